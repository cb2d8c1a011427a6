"""tastegraph: rating prediction for a local-business review site, as Spark DataFrame operators.

The library predicts the star rating a user would give a venue by blending an item-based
collaborative-filtering score with a gradient-boosted tree model over user, venue and activity
features. Every step is a lazy DataFrame transformation that Spark partitions, shuffles and
optimises; nothing is collected to the driver except the fitted trees.
"""

__version__ = "0.1.0"
