"""Reference SQL of the queries, for DuckDB over the same tables registered as views.

Each constant states what one query returns in plain SQL, written from the definitions rather
than from the Spark plans, so tests can compare the distributed result with an independent one.
Pearson similarity here is computed from centred sums over the common raters, not from moments.
Queries whose result is not fixed (models, approximations, streams) have no entry.
"""

from __future__ import annotations

_R = "5.0::DOUBLE"

# Building blocks of the collaborative-filtering queries.
_CF = f"""
m AS (SELECT business_id, user_id, max(stars) AS stars FROM ratings GROUP BY business_id, user_id),
im AS (SELECT business_id, avg(stars) AS mean_stars, count(*) AS n_ratings FROM ratings GROUP BY business_id),
um AS (SELECT user_id, avg(stars) AS mean_stars, count(*) AS n_ratings FROM ratings GROUP BY user_id),
rp AS (SELECT DISTINCT user_id, business_id FROM requests),
cls AS (
  SELECT rp.user_id, rp.business_id,
         um.user_id IS NOT NULL AS user_known, im.business_id IS NOT NULL AS item_known,
         um.mean_stars AS user_mean, im.mean_stars AS item_mean,
         CASE WHEN um.user_id IS NOT NULL AND im.business_id IS NOT NULL THEN 'warm'
              WHEN im.business_id IS NOT NULL THEN 'cold_user'
              WHEN um.user_id IS NOT NULL THEN 'cold_item'
              ELSE 'cold_both' END AS segment
  FROM rp LEFT JOIN um ON um.user_id = rp.user_id LEFT JOIN im ON im.business_id = rp.business_id),
warm AS (SELECT user_id, business_id FROM cls WHERE segment = 'warm'),
cand AS (
  SELECT w.user_id, w.business_id, m.business_id AS neighbor_id, m.stars AS neighbor_stars
  FROM warm w JOIN m ON m.user_id = w.user_id),
pk AS (SELECT DISTINCT least(business_id, neighbor_id) AS item_a, greatest(business_id, neighbor_id) AS item_b FROM cand),
co AS (
  SELECT pk.item_a, pk.item_b, ma.user_id, ma.stars AS x, mb.stars AS y
  FROM pk JOIN m ma ON ma.business_id = pk.item_a
          JOIN m mb ON mb.business_id = pk.item_b AND mb.user_id = ma.user_id),
cs AS (
  SELECT item_a, item_b, count(*) AS n_common, sum(x) AS sum_a, sum(y) AS sum_b,
         avg(x) AS ax, avg(y) AS ay, avg(({_R} - abs(x - y)) / {_R}) AS agree
  FROM co GROUP BY item_a, item_b),
pe AS (
  SELECT co.item_a, co.item_b, sum((x - ax) * (y - ay)) AS num,
         sum((x - ax) * (x - ax)) AS vx, sum((y - ay) * (y - ay)) AS vy
  FROM co JOIN cs ON cs.item_a = co.item_a AND cs.item_b = co.item_b GROUP BY co.item_a, co.item_b),
sim AS (
  SELECT pk.item_a, pk.item_b, coalesce(cs.n_common, 0) AS n_common, cs.sum_a, cs.sum_b, pe.vx, pe.vy,
         CASE WHEN coalesce(cs.n_common, 0) <= 1 THEN ({_R} - abs(ia.mean_stars - ib.mean_stars)) / {_R}
              WHEN cs.n_common = 2 THEN cs.agree
              WHEN pe.vx = 0 OR pe.vy = 0 THEN 0.0::DOUBLE
              ELSE pe.num / (sqrt(pe.vx) * sqrt(pe.vy)) END AS weight
  FROM pk LEFT JOIN cs ON cs.item_a = pk.item_a AND cs.item_b = pk.item_b
          LEFT JOIN pe ON pe.item_a = pk.item_a AND pe.item_b = pk.item_b
          JOIN im ia ON ia.business_id = pk.item_a JOIN im ib ON ib.business_id = pk.item_b),
wc AS (
  SELECT c.user_id, c.business_id, c.neighbor_id, c.neighbor_stars, s.weight, s.n_common, s.vx, s.vy
  FROM cand c JOIN sim s ON s.item_a = least(c.business_id, c.neighbor_id)
                        AND s.item_b = greatest(c.business_id, c.neighbor_id)),
topk AS (
  SELECT * FROM (
    SELECT wc.*, row_number() OVER (PARTITION BY user_id, business_id
                                    ORDER BY round(weight, 9) DESC, neighbor_id ASC) AS rank
    FROM wc) t WHERE rank <= 10),
ns AS (
  SELECT user_id, business_id, count(*)::INTEGER AS n_neighbors,
         CASE WHEN sum(abs(weight)) <> 0 THEN sum(weight * neighbor_stars) / sum(abs(weight))
              ELSE 3.0::DOUBLE END AS score
  FROM topk GROUP BY user_id, business_id),
cold AS (
  SELECT user_id, business_id, segment,
         CASE WHEN NOT item_known THEN coalesce(user_mean, 3.0::DOUBLE) ELSE 3.0::DOUBLE END AS score
  FROM cls WHERE segment <> 'warm'),
scores AS (
  SELECT user_id, business_id, 'warm' AS segment, score FROM ns
  UNION ALL SELECT user_id, business_id, segment, score FROM cold),
cf AS (
  SELECT r.user_id, r.business_id, r.stars, s.score AS prediction, s.segment
  FROM requests r LEFT JOIN scores s ON s.user_id = r.user_id AND s.business_id = r.business_id),
blend AS (
  SELECT cf.user_id, cf.business_id, cf.stars, cf.prediction AS cf,
         coalesce(im.mean_stars, 3.0::DOUBLE) AS model,
         0.07::DOUBLE * cf.prediction + (1 - 0.07::DOUBLE) * coalesce(im.mean_stars, 3.0::DOUBLE) AS prediction
  FROM cf LEFT JOIN im ON im.business_id = cf.business_id)
"""


def _cf(select: str) -> str:
    return f"WITH {_CF.strip()}\n{select.strip()}\n"


def _report(source: str) -> str:
    return f"""
SELECT count(*) AS n_scored,
       sqrt(avg((prediction - stars) * (prediction - stars))) AS rmse,
       count(*) FILTER (WHERE round(abs(prediction - stars), 9) <= 1) AS bucket_0_1,
       count(*) FILTER (WHERE round(abs(prediction - stars), 9) > 1 AND round(abs(prediction - stars), 9) <= 2) AS bucket_1_2,
       count(*) FILTER (WHERE round(abs(prediction - stars), 9) > 2 AND round(abs(prediction - stars), 9) <= 3) AS bucket_2_3,
       count(*) FILTER (WHERE round(abs(prediction - stars), 9) > 3 AND round(abs(prediction - stars), 9) <= 4) AS bucket_3_4,
       count(*) FILTER (WHERE round(abs(prediction - stars), 9) > 4) AS bucket_over_4
FROM {source} WHERE stars IS NOT NULL"""


_SEGMENTS = "(VALUES ('warm'), ('cold_user'), ('cold_item'), ('cold_both')) AS seg(segment)"

ITEM_CF_PREDICTIONS_SQL = _cf("SELECT user_id, business_id, stars, prediction FROM cf")
#: The held-out venues take the place of the requests, the other ratings that of the ratings.
CF_LATEST_RATING_BACKTEST_SQL = ITEM_CF_PREDICTIONS_SQL.replace(
    "WITH ",
    """WITH venues_of_user AS (
  SELECT user_id, business_id, max(stars) AS stars, count(*) OVER (PARTITION BY user_id) AS n,
         row_number() OVER (PARTITION BY user_id ORDER BY max(rated_at) DESC NULLS LAST, business_id) AS latest
  FROM ratings GROUP BY user_id, business_id),
requests AS (SELECT user_id, business_id, stars FROM venues_of_user WHERE latest = 1 AND n > 1),
ratings AS (SELECT * FROM ratings ANTI JOIN requests USING (user_id, business_id)),
""",
    1,
)
CLASSIFY_PAIRS_SQL = _cf("SELECT user_id, business_id, user_known, item_known, segment FROM cls")
NEIGHBOR_CANDIDATES_SQL = _cf("SELECT user_id, business_id, neighbor_id, neighbor_stars FROM cand")
PAIR_KEYS_SQL = _cf("SELECT item_a, item_b FROM pk")
CO_RATINGS_SQL = _cf("SELECT item_a, item_b, n_common, sum_a, sum_b FROM cs")
MEAN_GAP_SIMILARITY_SQL = _cf("SELECT item_a, item_b, n_common, weight FROM sim WHERE n_common <= 1")
AGREEMENT_SIMILARITY_SQL = _cf("SELECT item_a, item_b, weight FROM sim WHERE n_common = 2")
PEARSON_SIMILARITY_SQL = _cf("SELECT item_a, item_b, n_common, weight FROM sim WHERE n_common >= 3")
ITEM_SIMILARITY_SQL = _cf("SELECT item_a, item_b, n_common, weight FROM sim")
TOP_K_NEIGHBORS_SQL = _cf(
    "SELECT user_id, business_id, rank::INTEGER AS rank, neighbor_id, weight, neighbor_stars FROM topk"
)
NEIGHBORHOOD_SCORE_SQL = _cf("SELECT user_id, business_id, n_neighbors, score FROM ns")
COLD_START_SCORE_SQL = _cf("SELECT user_id, business_id, segment, score FROM cold")
WRITE_CF_PREDICTIONS_CSV_SQL = _cf("SELECT user_id, business_id, prediction FROM cf")
CF_ERROR_REPORT_SQL = _cf(_report("cf"))
CF_ERROR_BY_SEGMENT_SQL = _cf(
    f"""
SELECT seg.segment, count(cf.stars) AS n_scored,
       sqrt(avg((cf.prediction - cf.stars) * (cf.prediction - cf.stars))) AS rmse
FROM {_SEGMENTS} LEFT JOIN cf ON cf.segment = seg.segment AND cf.stars IS NOT NULL
GROUP BY seg.segment"""
)
COLD_START_PROFILE_SQL = _cf(
    f"""
SELECT seg.segment, count(r.user_id) AS n_rows,
       count(DISTINCT CASE WHEN r.user_id IS NOT NULL THEN (r.user_id, r.business_id) END) AS n_pairs,
       count(r.stars) AS n_labelled
FROM {_SEGMENTS} LEFT JOIN (
  SELECT q.user_id, q.business_id, q.stars, c.segment
  FROM requests q JOIN cls c ON c.user_id = q.user_id AND c.business_id = q.business_id) r
  ON r.segment = seg.segment
GROUP BY seg.segment"""
)
SIMILARITY_TIER_PROFILE_SQL = _cf(
    """
SELECT t.tier, coalesce(c.candidates, 0) AS candidates, coalesce(c.zero_variance, 0) AS zero_variance,
       coalesce(k.negative_kept, 0) AS negative_kept
FROM (VALUES ('n=0'), ('n=1'), ('n=2'), ('n>=3')) AS t(tier)
LEFT JOIN (
  SELECT CASE WHEN n_common = 0 THEN 'n=0' WHEN n_common = 1 THEN 'n=1' WHEN n_common = 2 THEN 'n=2' ELSE 'n>=3' END AS tier,
         count(*) AS candidates,
         count(*) FILTER (WHERE n_common >= 3 AND (vx = 0 OR vy = 0)) AS zero_variance
  FROM wc GROUP BY 1) c ON c.tier = t.tier
LEFT JOIN (
  SELECT CASE WHEN n_common = 0 THEN 'n=0' WHEN n_common = 1 THEN 'n=1' WHEN n_common = 2 THEN 'n=2' ELSE 'n>=3' END AS tier,
         count(*) AS negative_kept
  FROM topk WHERE weight < 0 GROUP BY 1) k ON k.tier = t.tier"""
)
ALIGN_SCORES_SQL = _cf("SELECT user_id, business_id, stars, cf, model FROM blend")
BLEND_SCORES_SQL = _cf("SELECT user_id, business_id, cf, model, prediction FROM blend")
RMSE_SQL = _cf(
    """
SELECT count(*) AS n_scored, sqrt(avg((prediction - stars) * (prediction - stars))) AS rmse
FROM blend WHERE stars IS NOT NULL"""
)
ERROR_HISTOGRAM_SQL = _cf(
    """
SELECT b.bucket, count(e.err) AS n
FROM (VALUES ('0-1', -1.0, 1.0), ('1-2', 1.0, 2.0), ('2-3', 2.0, 3.0), ('3-4', 3.0, 4.0), ('>4', 4.0, 1e300))
     AS b(bucket, lo, hi)
LEFT JOIN (SELECT round(abs(prediction - stars), 9) AS err FROM blend WHERE stars IS NOT NULL) e
  ON e.err > b.lo AND e.err <= b.hi
GROUP BY b.bucket"""
)
BLEND_ALPHA_SWEEP_SQL = _cf(
    """
SELECT a.k / 100.0::DOUBLE AS alpha,
       sqrt(avg(((a.k / 100.0::DOUBLE) * cf + (1 - a.k / 100.0::DOUBLE) * model - stars)
              * ((a.k / 100.0::DOUBLE) * cf + (1 - a.k / 100.0::DOUBLE) * model - stars))) AS rmse
FROM range(0, 101) AS a(k) CROSS JOIN (SELECT cf, model, stars FROM blend WHERE stars IS NOT NULL) b
GROUP BY a.k"""
)

# Similarity of every co-rated pair of distinct venues, over the whole ratings table.
_ALL_PAIRS = f"""
m AS (SELECT business_id, user_id, max(stars) AS stars FROM ratings GROUP BY business_id, user_id),
im AS (SELECT business_id, avg(stars) AS mean_stars FROM ratings GROUP BY business_id),
co AS (
  SELECT a.business_id AS item_a, b.business_id AS item_b, a.stars AS x, b.stars AS y
  FROM m a JOIN m b ON a.user_id = b.user_id AND a.business_id < b.business_id),
cs AS (
  SELECT item_a, item_b, count(*) AS n_common, avg(x) AS ax, avg(y) AS ay,
         avg(({_R} - abs(x - y)) / {_R}) AS agree
  FROM co GROUP BY item_a, item_b),
pe AS (
  SELECT co.item_a, co.item_b, sum((x - ax) * (y - ay)) AS num,
         sum((x - ax) * (x - ax)) AS vx, sum((y - ay) * (y - ay)) AS vy
  FROM co JOIN cs ON cs.item_a = co.item_a AND cs.item_b = co.item_b GROUP BY co.item_a, co.item_b),
sim AS (
  SELECT cs.item_a, cs.item_b, cs.n_common,
         CASE WHEN cs.n_common <= 1 THEN ({_R} - abs(ia.mean_stars - ib.mean_stars)) / {_R}
              WHEN cs.n_common = 2 THEN cs.agree
              WHEN pe.vx = 0 OR pe.vy = 0 THEN 0.0::DOUBLE
              ELSE pe.num / (sqrt(pe.vx) * sqrt(pe.vy)) END AS weight
  FROM cs JOIN pe ON pe.item_a = cs.item_a AND pe.item_b = cs.item_b
          JOIN im ia ON ia.business_id = cs.item_a JOIN im ib ON ib.business_id = cs.item_b)
"""
CO_RATED_ITEM_SIMILARITY_SQL = f"WITH {_ALL_PAIRS.strip()}\nSELECT item_a, item_b, n_common, weight FROM sim\n"
SIMILAR_BUSINESSES_TOP_K_SQL = f"""WITH {_ALL_PAIRS.strip()},
both_ways AS (
  SELECT item_a AS business_id, item_b AS neighbor_id, weight, n_common FROM sim
  UNION ALL SELECT item_b, item_a, weight, n_common FROM sim)
SELECT business_id, rank::INTEGER AS rank, neighbor_id, weight, n_common FROM (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY round(weight, 9) DESC, neighbor_id ASC) AS rank
  FROM both_ways) t
WHERE rank <= 10
"""

#: The older snapshot hides the table behind a part of it of the same name.
SIMILARITY_DRIFT_SQL = f"""
WITH old AS (WITH ratings AS (SELECT * FROM ratings WHERE rated_at < TIMESTAMP '2024-01-01 00:00:00'), {_ALL_PAIRS.strip()} SELECT * FROM sim),
new AS (WITH {_ALL_PAIRS.strip()} SELECT * FROM sim)
SELECT item_a, item_b, coalesce(old.n_common, 0) AS n_common_old, new.n_common AS n_common_new,
       round(old.weight, 9) AS weight_old, round(new.weight, 9) AS weight_new, round(new.weight - old.weight, 9) AS drift
FROM new LEFT JOIN old USING (item_a, item_b)"""

ITEM_MEANS_SQL = "SELECT business_id, avg(stars) AS mean_stars, count(*) AS n_ratings FROM ratings GROUP BY business_id"
USER_MEANS_SQL = "SELECT user_id, avg(stars) AS mean_stars, count(*) AS n_ratings FROM ratings GROUP BY user_id"
RATING_MATRIX_SQL = "SELECT business_id, user_id, max(stars) AS stars FROM ratings GROUP BY business_id, user_id"
ITEM_RATERS_SQL = """
SELECT business_id, list_sort(list(DISTINCT user_id)) AS raters, count(DISTINCT user_id) AS n_raters
FROM ratings GROUP BY business_id"""
USER_ITEMS_SQL = """
SELECT user_id, list_sort(list(DISTINCT business_id)) AS items, count(DISTINCT business_id) AS n_items
FROM ratings GROUP BY user_id"""
DUPLICATE_RATING_REPORT_SQL = """
SELECT user_id, business_id, count(*) AS n_rows, count(DISTINCT stars) AS n_distinct_stars,
       min(stars) AS min_stars, max(stars) AS max_stars, max(stars) AS kept_stars,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings GROUP BY user_id, business_id HAVING count(*) >= 2"""

_SIZE = """CASE WHEN time IS NULL THEN NULL
     WHEN NOT json_valid(time) THEN length(time)
     ELSE CASE json_type(CASE WHEN json_valid(time) THEN time END::JSON)
            WHEN 'OBJECT' THEN len(json_keys(CASE WHEN json_valid(time) THEN time END::JSON))
            WHEN 'ARRAY' THEN json_array_length(CASE WHEN json_valid(time) THEN time END::JSON)
            ELSE length(time) END END"""
CHECKIN_SIZE_SQL = f"SELECT business_id, time, ({_SIZE})::BIGINT AS size FROM checkins"
CHECKIN_SLOTS_SQL = f"SELECT business_id, sum({_SIZE})::BIGINT AS checkin_slots FROM checkins GROUP BY business_id"
PHOTO_COUNTS_SQL = "SELECT business_id, count(*) AS photo_count FROM photos GROUP BY business_id"
TIP_LIKES_SQL = "SELECT business_id, user_id, sum(likes)::BIGINT AS tip_likes FROM tips GROUP BY business_id, user_id"
LATEST_USER_RECORDS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) AS rn FROM reviewers) t
WHERE rn = 1"""
LATEST_BUSINESS_RECORDS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY updated_at DESC) AS rn FROM venues) t
WHERE rn = 1"""
BUSINESS_ACTIVITY_SUMMARY_SQL = f"""
WITH ids AS (
  SELECT business_id FROM ratings UNION SELECT business_id FROM venues UNION SELECT business_id FROM checkins
  UNION SELECT business_id FROM photos UNION SELECT business_id FROM tips),
r AS (SELECT business_id, count(*) AS n, avg(stars) AS mean_stars FROM ratings GROUP BY 1),
c AS (SELECT business_id, sum({_SIZE})::BIGINT AS checkin_slots FROM checkins GROUP BY 1),
p AS (SELECT business_id, count(*) AS n FROM photos GROUP BY 1),
t AS (SELECT business_id, count(*) AS n FROM tips GROUP BY 1),
v AS (SELECT DISTINCT business_id FROM venues)
SELECT ids.business_id, coalesce(r.n, 0) AS n_ratings, r.mean_stars, c.checkin_slots,
       coalesce(p.n, 0) AS photo_count, coalesce(t.n, 0) AS n_tips, v.business_id IS NOT NULL AS has_record
FROM ids LEFT JOIN r USING (business_id) LEFT JOIN c USING (business_id) LEFT JOIN p USING (business_id)
         LEFT JOIN t USING (business_id) LEFT JOIN v USING (business_id)"""


def _encode(key: str, codes: dict[str, int], default: int) -> str:
    whens = " ".join(f"WHEN '{text}' THEN {code}" for text, code in codes.items())
    return f"(CASE attributes['{key}'] {whens} ELSE {default} END)::INTEGER"


ENCODE_HAS_TV_SQL = f"SELECT business_id, updated_at, {_encode('HasTV', {'True': 1, 'False': -1}, 0)} AS has_tv FROM venues"
ENCODE_NOISE_LEVEL_SQL = (
    "SELECT business_id, updated_at, "
    f"{_encode('NoiseLevel', {'quiet': 1, 'average': 2, 'loud': 3, 'very_loud': 4}, 2)} AS noise_level FROM venues"
)
ENCODE_GOOD_FOR_GROUPS_SQL = (
    "SELECT business_id, updated_at, "
    f"{_encode('RestaurantsGoodForGroups', {'True': 1, 'False': -1}, 0)} AS good_for_groups FROM venues"
)
ENCODE_PRICE_RANGE_SQL = (
    "SELECT business_id, updated_at, "
    f"{_encode('RestaurantsPriceRange2', {'1': 1, '2': 2, '3': 3, '4': 4}, 2)} AS price_range FROM venues"
)
ENCODE_WIFI_SQL = f"SELECT business_id, updated_at, {_encode('WiFi', {'free': 1, 'no': -1}, 0)} AS wifi FROM venues"
SCALE_COORDINATES_SQL = """
SELECT business_id, updated_at, coalesce((longitude + 180) / 360.0, 0.5) AS longitude_scaled,
       coalesce((latitude + 90) / 180.0, 0.5) AS latitude_scaled FROM venues"""
_COMPLIMENTS = " + ".join(
    f"compliment_{c}::DOUBLE"
    for c in ["hot", "more", "profile", "cute", "list", "note", "plain", "cool", "funny", "writer", "photos"]
)
COMPLIMENT_TOTAL_SQL = f"SELECT user_id, updated_at, {_COMPLIMENTS} AS compliments FROM reviewers"

_USER_FEATURES = f"""
uf AS (
  SELECT user_id, average_stars::DOUBLE AS user_avg_stars, review_count::DOUBLE AS user_review_count,
         fans::DOUBLE AS user_fans, useful::DOUBLE AS user_useful, funny::DOUBLE AS user_funny,
         cool::DOUBLE AS user_cool, {_COMPLIMENTS} AS user_compliments
  FROM ({LATEST_USER_RECORDS_SQL.strip()}) u)"""
_BUSINESS_FEATURES = f"""
bf AS (
  SELECT business_id, stars::DOUBLE AS business_stars, review_count::DOUBLE AS business_review_count,
         {_encode('HasTV', {'True': 1, 'False': -1}, 0)}::DOUBLE AS has_tv,
         {_encode('NoiseLevel', {'quiet': 1, 'average': 2, 'loud': 3, 'very_loud': 4}, 2)}::DOUBLE AS noise_level,
         {_encode('RestaurantsGoodForGroups', {'True': 1, 'False': -1}, 0)}::DOUBLE AS good_for_groups,
         {_encode('RestaurantsPriceRange2', {'1': 1, '2': 2, '3': 3, '4': 4}, 2)}::DOUBLE AS price_range,
         {_encode('WiFi', {'free': 1, 'no': -1}, 0)}::DOUBLE AS wifi,
         coalesce((longitude + 180) / 360.0, 0.5) AS longitude_scaled,
         coalesce((latitude + 90) / 180.0, 0.5) AS latitude_scaled,
         is_open::DOUBLE AS is_open
  FROM ({LATEST_BUSINESS_RECORDS_SQL.strip()}) v)"""
_ACTIVITY = f"""
cs AS (SELECT business_id, sum({_SIZE})::DOUBLE AS checkin_slots FROM checkins GROUP BY business_id),
pc AS (SELECT business_id, count(*)::DOUBLE AS photo_count FROM photos GROUP BY business_id),
tl AS (SELECT business_id, user_id, sum(likes)::DOUBLE AS tip_likes FROM tips GROUP BY business_id, user_id)"""
_FEATURE_COLUMNS = """uf.user_avg_stars, uf.user_review_count, uf.user_fans, uf.user_useful, uf.user_funny,
       uf.user_cool, uf.user_compliments, bf.business_stars, bf.business_review_count, bf.has_tv,
       bf.noise_level, bf.good_for_groups, bf.price_range, bf.wifi, bf.longitude_scaled,
       bf.latitude_scaled, bf.is_open, cs.checkin_slots, pc.photo_count, tl.tip_likes"""


def _feature_rows(rows: str) -> str:
    return f"""WITH {_USER_FEATURES.strip()},
{_BUSINESS_FEATURES.strip()},
{_ACTIVITY.strip()}
SELECT x.user_id, x.business_id, x.stars, {_FEATURE_COLUMNS}
FROM {rows} x LEFT JOIN uf ON uf.user_id = x.user_id
  LEFT JOIN bf ON bf.business_id = x.business_id
  LEFT JOIN cs ON cs.business_id = x.business_id
  LEFT JOIN pc ON pc.business_id = x.business_id
  LEFT JOIN tl ON tl.business_id = x.business_id AND tl.user_id = x.user_id
"""


USER_FEATURES_SQL = f"WITH {_USER_FEATURES.strip()}\nSELECT * FROM uf"
BUSINESS_FEATURES_SQL = f"WITH {_BUSINESS_FEATURES.strip()}\nSELECT * FROM bf"
TRAINING_FEATURE_TABLE_SQL = _feature_rows("ratings")
FEATURE_TABLE_SQL = _feature_rows("requests")
JOIN_USER_FEATURES_SQL = f"""WITH {_USER_FEATURES.strip()}
SELECT r.user_id, r.business_id, uf.* EXCLUDE (user_id) FROM requests r LEFT JOIN uf ON uf.user_id = r.user_id"""
JOIN_BUSINESS_FEATURES_SQL = f"""WITH {_BUSINESS_FEATURES.strip()},
{_ACTIVITY.strip()}
SELECT r.user_id, r.business_id, bf.* EXCLUDE (business_id), cs.checkin_slots, pc.photo_count
FROM requests r LEFT JOIN bf ON bf.business_id = r.business_id
  LEFT JOIN cs ON cs.business_id = r.business_id LEFT JOIN pc ON pc.business_id = r.business_id"""
JOIN_TIP_FEATURES_SQL = f"""WITH {_ACTIVITY.strip()}
SELECT r.user_id, r.business_id, tl.tip_likes
FROM requests r LEFT JOIN tl ON tl.business_id = r.business_id AND tl.user_id = r.user_id"""
_FEATURE_NAMES = [c.strip().split(".")[1] for c in _FEATURE_COLUMNS.replace("\n", " ").split(",")]
FEATURE_NULL_PROFILE_SQL = (
    f"WITH f AS ({_feature_rows('requests').strip()})\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE {name} IS NULL) AS n_null FROM f"
        for name in _FEATURE_NAMES
    )
)
_FEATURE_VALUES = "\n  UNION ALL ".join(
    f"SELECT '{name}' AS feature, {name}::DOUBLE AS value, {train} AS train FROM {rows}"
    for name in _FEATURE_NAMES
    for train, rows in ((1, "t"), (0, "r"))
)
FEATURE_DRIFT_SQL = f"""
WITH t AS ({_feature_rows('ratings').strip()}),
r AS ({_feature_rows('requests').strip()}),
v AS ({_FEATURE_VALUES}),
shares AS (
  SELECT feature,
         count(*) FILTER (WHERE value IS NULL AND train = 1) / nullif(count(*) FILTER (WHERE train = 1), 0) AS train_null_share,
         count(*) FILTER (WHERE value IS NULL AND train = 0) / nullif(count(*) FILTER (WHERE train = 0), 0) AS request_null_share
  FROM v GROUP BY feature),
up_to AS (
  SELECT feature, sum(train) OVER x / nullif(sum(train) OVER y, 0) AS a, sum(1 - train) OVER x / nullif(sum(1 - train) OVER y, 0) AS b
  FROM v WHERE value IS NOT NULL WINDOW x AS (PARTITION BY feature ORDER BY value), y AS (PARTITION BY feature)),
d AS (SELECT feature, max(abs(a - b)) AS distance FROM up_to GROUP BY feature)
SELECT feature, train_null_share, request_null_share, distance FROM shares LEFT JOIN d USING (feature)"""
POINT_IN_TIME_FEATURES_SQL = """
SELECT user_id, business_id, stars, rated_at,
  CASE WHEN rated_at IS NOT NULL THEN (SELECT count(*) FROM ratings e WHERE e.user_id = r.user_id AND e.rated_at < r.rated_at) END
    AS user_prior_ratings,
  (SELECT avg(stars) FROM ratings e WHERE e.user_id = r.user_id AND e.rated_at < r.rated_at) AS user_prior_mean,
  CASE WHEN rated_at IS NOT NULL THEN (SELECT count(*) FROM ratings e WHERE e.business_id = r.business_id AND e.rated_at < r.rated_at) END
    AS venue_prior_ratings,
  (SELECT avg(stars) FROM ratings e WHERE e.business_id = r.business_id AND e.rated_at < r.rated_at) AS venue_prior_mean,
  (SELECT sum(likes)::BIGINT FROM tips t WHERE t.user_id = r.user_id AND t.business_id = r.business_id AND t.date < r.rated_at)
    AS prior_tip_likes
FROM ratings r"""

# Uploaded CSV lines: headers per file, field split, validation.
_LINES = r"""
hdr AS (SELECT file_name, line AS header FROM rating_lines WHERE line_no = 1),
body AS (
  SELECT l.file_name, l.line_no, l.line, string_split(l.line, ',') AS f
  FROM rating_lines l LEFT JOIN hdr h ON h.file_name = l.file_name
  WHERE h.header IS NULL OR l.line <> h.header),
typed AS (
  SELECT file_name, line_no, line, len(f) AS n_fields, f[1] AS user_id, f[2] AS business_id,
         regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS stars_text FROM body)
"""
_DECIMAL = r"regexp_full_match(coalesce(stars_text, ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')"
DROP_HEADER_ROWS_SQL = f"WITH {_LINES.strip()}\nSELECT file_name, line_no, line FROM body"
INGEST_RATING_LINES_SQL = f"""WITH {_LINES.strip()}
SELECT file_name, line_no, user_id, business_id, stars_text::DOUBLE AS stars
FROM typed WHERE n_fields >= 3 AND {_DECIMAL}"""
QUARANTINED_RATING_LINES_SQL = f"""WITH {_LINES.strip()}
SELECT file_name, line_no, line,
       CASE WHEN n_fields < 3 THEN 'too_few_fields' ELSE 'bad_stars' END AS reason
FROM typed WHERE NOT (n_fields >= 3 AND {_DECIMAL})"""
INGEST_REQUEST_LINES_SQL = f"""WITH {_LINES.strip()}
SELECT file_name, line_no, user_id, business_id,
       CASE WHEN n_fields >= 3 THEN stars_text::DOUBLE END AS stars
FROM typed WHERE n_fields = 2 OR (n_fields >= 3 AND {_DECIMAL})"""

_VALID_JSON = "coalesce(json_type(CASE WHEN json_valid(line) THEN line END::JSON) = 'OBJECT', false)"
MALFORMED_RECORD_LINES_SQL = f"SELECT kind, line FROM record_lines WHERE NOT {_VALID_JSON}"
PARSE_PHOTO_RECORDS_SQL = f"""
SELECT (CASE WHEN json_valid(line) THEN line END)::JSON->>'photo_id' AS photo_id, (CASE WHEN json_valid(line) THEN line END)::JSON->>'business_id' AS business_id
FROM record_lines WHERE kind = 'photo' AND {_VALID_JSON}"""
PARSE_TIP_RECORDS_SQL = f"""
SELECT (CASE WHEN json_valid(line) THEN line END)::JSON->>'business_id' AS business_id, (CASE WHEN json_valid(line) THEN line END)::JSON->>'user_id' AS user_id,
       TRY_CAST((CASE WHEN json_valid(line) THEN line END)::JSON->>'likes' AS BIGINT) AS likes
FROM record_lines WHERE kind = 'tip' AND {_VALID_JSON}"""
_USER_LONGS = ["review_count", "fans", "useful", "funny", "cool"] + [
    f"compliment_{c}"
    for c in ["hot", "more", "profile", "cute", "list", "note", "plain", "cool", "funny", "writer", "photos"]
]
PARSE_USER_RECORDS_SQL = (
    "SELECT (CASE WHEN json_valid(line) THEN line END)::JSON->>'user_id' AS user_id, TRY_CAST((CASE WHEN json_valid(line) THEN line END)::JSON->>'average_stars' AS DOUBLE) AS average_stars, "
    + ", ".join(f"TRY_CAST((CASE WHEN json_valid(line) THEN line END)::JSON->>'{c}' AS BIGINT) AS {c}" for c in _USER_LONGS)
    + f" FROM record_lines WHERE kind = 'user' AND {_VALID_JSON}"
)
