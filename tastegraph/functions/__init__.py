"""Column expressions: attribute encoders and the scalar features of the model.

Each function returns a ``Column`` built from Spark's built-in functions, so it runs inside
whole-stage code generation; none is a Python UDF.
"""
