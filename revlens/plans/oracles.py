"""DuckDB SQL stating what the jobs compute, over the input tables registered as
views under their own names.  The test suite runs each statement next to the
matching Spark job and compares the results.

The SQL is written independently of the Spark code: it works on whole sets
with joins and grouping, where the Spark jobs compile lexicons into
expressions, use histogram quantiles and salted joins.
"""

from __future__ import annotations

from revlens.config import MODEL_FEATURES, NULL_TOKENS
from revlens.functions.parsing import DECIMAL_PATTERN
from revlens.functions.text import WS
from revlens.sources.tables import CATALOG_COLUMNS, REVIEW_COLUMNS

_TOKENS = ", ".join("'" + t + "'" for t in NULL_TOKENS)
_DEC = DECIMAL_PATTERN.removeprefix("^").removesuffix(r"\z")


def _nt(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_DEC}') THEN TRY_CAST({c} AS DOUBLE) END"


def _flag(c: str) -> str:
    return f"coalesce(TRY_CAST(trunc({_num(c)}) AS BIGINT), 0)"


def _ts(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?') "
            f"AND TRY_CAST(substr({c}, 1, 4) AS INTEGER) >= 1 THEN "
            f"CASE WHEN length({c}) = 10 THEN try_strptime({c}, '%Y-%m-%d') "
            f"ELSE try_strptime({c}, '%Y-%m-%d %H:%M:%S') END END")


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^[{WS}]+|[{WS}]+$', '', 'g')"


def _collapse(x: str) -> str:
    return _strip(f"regexp_replace({x}, '[{WS}]+', ' ', 'g')")


def _no_urls(x: str) -> str:
    return f"regexp_replace(lower({x}), '(http|www)[^{WS}]*', ' ', 'g')"


_ID_PARTS = ", ".join(f"coalesce(CAST(length({c}) AS VARCHAR) || ':' || {c}, '-')"
                      for c in list(REVIEW_COLUMNS) + [f"cat_{c}" for c in CATALOG_COLUMNS if c != "product_id"])

# The review master: reviews joined to the catalogue, filtered, deduplicated, parsed.
REVIEW_MASTER = f"""
WITH rv AS (
  SELECT DISTINCT {", ".join(f"{_nt(c)} AS {c}" for c in REVIEW_COLUMNS)} FROM product_reviews
), rf AS (
  SELECT * FROM rv WHERE product_id IS NOT NULL AND review_text IS NOT NULL AND {_num('rating')} IS NOT NULL
), ct AS (
  SELECT DISTINCT {_nt('product_id')} AS product_id,
    {", ".join(f"{_nt(c)} AS cat_{c}" for c in CATALOG_COLUMNS if c != "product_id")} FROM product_catalog
), j AS (
  SELECT * FROM rf LEFT JOIN ct USING (product_id)
), p AS (
  SELECT *, coalesce(review_title, '') AS title_, {_num('rating')} AS rating_ FROM j
)
SELECT sha256(concat_ws('|', {_ID_PARTS})) AS review_id, author_id, product_id,
  coalesce(cat_product_name, product_name) AS product_name_final,
  coalesce(cat_brand_name, brand_name) AS brand_name_final,
  rating_ AS rating,
  CASE WHEN rating_ >= 4 THEN 'positive' WHEN rating_ = 3 THEN 'neutral' ELSE 'negative' END AS rating_category,
  {_num('is_recommended')} AS is_recommended, {_num('helpfulness')} AS helpfulness,
  {_num('total_feedback_count')} AS total_feedback_count,
  {_num('total_neg_feedback_count')} AS total_neg_feedback_count,
  {_num('total_pos_feedback_count')} AS total_pos_feedback_count,
  {_ts('submission_time')} AS submission_time,
  title_ AS review_title, review_text,
  {_strip(f"{_strip('title_')} || ' ' || {_strip('review_text')}")} AS raw_text,
  CAST(length(review_text) AS INTEGER) AS review_text_length,
  CAST(length({_strip(f"{_strip('title_')} || ' ' || {_strip('review_text')}")}) AS INTEGER) AS raw_text_length,
  CAST(length(title_) > 0 AS INTEGER) AS has_title,
  skin_tone, eye_color, skin_type, hair_color,
  {_num('coalesce(cat_price_usd, price_usd)')} AS price_usd_final,
  {_num('cat_brand_id')} AS brand_id, {_num('cat_loves_count')} AS loves_count,
  {_num('cat_rating')} AS product_rating, {_num('cat_reviews')} AS product_review_count,
  cat_size AS size, cat_variation_type AS variation_type, cat_variation_value AS variation_value,
  cat_ingredients AS ingredients,
  {_flag('cat_limited_edition')} AS limited_edition, {_flag('cat_new')} AS new,
  {_flag('cat_online_only')} AS online_only, {_flag('cat_out_of_stock')} AS out_of_stock,
  {_flag('cat_retailer_exclusive')} AS retailer_exclusive,
  cat_highlights AS highlights, cat_primary_category AS primary_category,
  cat_secondary_category AS secondary_category, cat_tertiary_category AS tertiary_category,
  {_num('cat_child_count')} AS child_count, {_num('cat_child_max_price')} AS child_max_price,
  {_num('cat_child_min_price')} AS child_min_price
FROM p
"""


def _with_master(body: str) -> str:
    return f"WITH review_master AS ({REVIEW_MASTER}) {body}"


_PRODUCT_RENAMES = {"product_name": "product_name_meta", "brand_name": "brand_name_meta",
                    "price_usd": "price_usd_meta", "rating": "product_rating", "reviews": "product_review_count"}
PRODUCT_MASTER = f"""
SELECT {", ".join(f"{c} AS {_PRODUCT_RENAMES.get(c, c)}" for c in CATALOG_COLUMNS)},
  product_name AS product_name_final, brand_name AS brand_name_final, price_usd AS price_usd_final
FROM product_catalog
"""

TYPED_PRODUCT_CATALOG = f"""
SELECT {_nt('product_id')} AS product_id, {_nt('product_name')} AS product_name, {_num(_nt('brand_id'))} AS brand_id,
  {_nt('brand_name')} AS brand_name, {_num(_nt('loves_count'))} AS loves_count, {_num(_nt('rating'))} AS rating,
  {_num(_nt('reviews'))} AS reviews, {_num(_nt('price_usd'))} AS price_usd,
  {_num(_nt('value_price_usd'))} AS value_price_usd, {_num(_nt('sale_price_usd'))} AS sale_price_usd,
  {_flag(_nt('limited_edition'))} AS limited_edition, {_flag(_nt('new'))} AS new,
  {_flag(_nt('online_only'))} AS online_only, {_flag(_nt('out_of_stock'))} AS out_of_stock,
  {_flag(_nt('retailer_exclusive'))} AS retailer_exclusive, {_nt('primary_category')} AS primary_category,
  {_nt('secondary_category')} AS secondary_category, {_nt('tertiary_category')} AS tertiary_category,
  {_num(_nt('child_count'))} AS child_count, {_num(_nt('child_max_price'))} AS child_max_price,
  {_num(_nt('child_min_price'))} AS child_min_price
FROM product_catalog
"""

TYPED_REVIEW_ROWS = f"""
SELECT source_file, {_nt('author_id')} AS author_id, {_num(_nt('rating'))} AS rating,
  {_num(_nt('is_recommended'))} AS is_recommended, {_num(_nt('helpfulness'))} AS helpfulness,
  {_num(_nt('total_feedback_count'))} AS total_feedback_count,
  {_num(_nt('total_neg_feedback_count'))} AS total_neg_feedback_count,
  {_num(_nt('total_pos_feedback_count'))} AS total_pos_feedback_count,
  {_ts(_nt('submission_time'))} AS submission_time, {_nt('review_text')} AS review_text,
  {_nt('review_title')} AS review_title, {_nt('skin_type')} AS skin_type, {_nt('product_id')} AS product_id,
  {_num(_nt('price_usd'))} AS price_usd
FROM product_reviews
"""

REJECTED_REVIEW_ROWS = f"""
SELECT source_file, author_id, product_id, rating, review_text, submission_time,
  CASE WHEN {_nt('product_id')} IS NULL THEN 'missing_product_id'
       WHEN {_nt('review_text')} IS NULL THEN 'missing_review_text'
       ELSE 'missing_rating' END AS reason
FROM product_reviews
WHERE {_nt('product_id')} IS NULL OR {_nt('review_text')} IS NULL OR {_num(_nt('rating'))} IS NULL
"""

REVIEW_DUPLICATE_COUNT = f"""
SELECT CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_reviews)) AS BIGINT) AS exact_repeats,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {", ".join(REVIEW_COLUMNS)} FROM product_reviews))
       AS BIGINT) AS repeats_ignoring_file
FROM product_reviews
"""

ORPHAN_REVIEW_AUDIT = f"""
WITH r AS (SELECT source_file, {_nt('product_id')} AS pid FROM product_reviews),
known AS (SELECT DISTINCT product_id FROM product_catalog)
SELECT source_file, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE pid IS NOT NULL AND pid NOT IN (SELECT product_id FROM known)) AS BIGINT) AS orphan_rows,
  CAST(count(*) FILTER (WHERE pid IS NULL) AS BIGINT) AS null_product_rows,
  count(*) FILTER (WHERE pid IS NOT NULL AND pid NOT IN (SELECT product_id FROM known))::DOUBLE / count(*)
    AS orphan_share
FROM r GROUP BY source_file
"""

NULL_PROFILE = "WITH c AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL OR {c} IN ({_TOKENS})) AS BIGINT) "
    f"AS null_count, count(*) AS n FROM product_reviews" for c in list(REVIEW_COLUMNS) + ["source_file"]) + """)
SELECT column_name, null_count, null_count::DOUBLE / n AS null_ratio,
  CAST(row_number() OVER (ORDER BY null_count DESC, column_name) AS INTEGER) AS rank FROM c
"""

RATING_DISTRIBUTION = _with_master("""
SELECT rating, count(*) AS reviews, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM review_master GROUP BY rating""")

SKIN_TYPE_DISTRIBUTION = _with_master("""
SELECT skin_type, count(*) AS reviews, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM review_master GROUP BY skin_type""")

RECOMMEND_RATE_BY_RATING = _with_master("""
SELECT rating, count(*) AS reviews, avg(is_recommended) AS recommend_rate,
  (SELECT avg(rating) FROM review_master) AS overall_mean_rating
FROM review_master GROUP BY rating""")

SKIN_TYPE_SUMMARY = _with_master("""
SELECT skin_type, avg(rating) AS mean_rating, count(*) AS reviews, avg(is_recommended) AS recommend_rate
FROM review_master WHERE skin_type IS NOT NULL GROUP BY skin_type""")

_PRODUCT_SUMMARY_BODY = """
SELECT product_id, product_name_final, brand_name_final, count(*) AS reviews, avg(rating) AS mean_rating,
  avg(price_usd_final) AS mean_price, avg(product_rating) AS mean_product_rating, avg(loves_count) AS mean_loves
FROM review_master
WHERE product_id IS NOT NULL AND product_name_final IS NOT NULL AND brand_name_final IS NOT NULL
GROUP BY product_id, product_name_final, brand_name_final"""

PRODUCT_SUMMARY = _with_master(_PRODUCT_SUMMARY_BODY)

MOST_REVIEWED_PRODUCTS = _with_master(f""", ps AS ({_PRODUCT_SUMMARY_BODY})
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, product_id, product_name_final, brand_name_final) AS INTEGER)
  AS rank, product_id, product_name_final, brand_name_final, reviews, mean_rating
FROM ps QUALIFY rank <= 10""")

TOP_RATED_PRODUCTS = _with_master(f""", ps AS ({_PRODUCT_SUMMARY_BODY}),
floors AS (SELECT 1 AS min_reviews UNION ALL SELECT 30)
SELECT min_reviews, CAST(row_number() OVER (PARTITION BY min_reviews ORDER BY mean_rating DESC, reviews DESC,
  product_id, product_name_final, brand_name_final) AS INTEGER) AS rank,
  product_id, product_name_final, brand_name_final, reviews, mean_rating
FROM floors JOIN ps ON ps.reviews >= floors.min_reviews QUALIFY rank <= 10""")

BRAND_SUMMARY = _with_master("""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, brand_name_final) AS INTEGER) AS rank, brand_name_final,
  count(*) AS reviews, avg(rating) AS mean_rating, avg(is_recommended) AS recommend_rate
FROM review_master WHERE brand_name_final IS NOT NULL GROUP BY brand_name_final QUALIFY rank <= 15""")

SKIN_TYPE_CATEGORY_CROSSTAB = _with_master("""
, s AS (SELECT skin_type FROM review_master WHERE skin_type IS NOT NULL GROUP BY skin_type
        ORDER BY count(*) DESC, skin_type LIMIT 5),
c AS (SELECT primary_category FROM review_master WHERE primary_category IS NOT NULL GROUP BY primary_category
      ORDER BY count(*) DESC, primary_category LIMIT 8)
SELECT s.skin_type, c.primary_category,
  (SELECT count(*) FROM review_master m WHERE m.skin_type = s.skin_type AND m.primary_category = c.primary_category)
  AS reviews
FROM s CROSS JOIN c""")

LENGTH_BY_SENTIMENT = _with_master("""
, q AS (SELECT rating_category, count(*) AS reviews, avg(review_text_length) AS mean_length,
        quantile_cont(review_text_length, 0.25) AS q1, quantile_cont(review_text_length, 0.5) AS median,
        quantile_cont(review_text_length, 0.75) AS q3
        FROM review_master GROUP BY rating_category)
SELECT q.rating_category, q.reviews, q.mean_length, q.q1, q.median, q.q3,
  (SELECT min(m.review_text_length)::DOUBLE FROM review_master m WHERE m.rating_category = q.rating_category
     AND m.review_text_length >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  (SELECT max(m.review_text_length)::DOUBLE FROM review_master m WHERE m.rating_category = q.rating_category
     AND m.review_text_length <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
FROM q""")

_SUMMARY_COLUMNS = ("rating", "helpfulness", "total_feedback_count", "review_text_length", "raw_text_length",
                    "price_usd_final", "loves_count")
NUMERIC_SUMMARY = _with_master(" " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS std, "
    f"min({c}::DOUBLE) AS min, quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50, "
    f"quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c}::DOUBLE) AS max FROM review_master"
    for c in _SUMMARY_COLUMNS))


def _histogram(column: str, bins: int) -> str:
    return _with_master(f"""
, v AS (SELECT {column}::DOUBLE AS x FROM review_master WHERE {column} IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / {bins} AS w FROM v),
c AS (SELECT CAST(CASE WHEN b.hi = b.lo THEN 0 ELSE least(floor((x - b.lo) / b.w), {bins - 1}) END AS INTEGER)
        AS bin, count(*) AS n FROM v, b GROUP BY 1)
SELECT CAST(r.range AS INTEGER) AS bin, b.lo + CAST(r.range AS INTEGER) * b.w AS lower,
  b.lo + (CAST(r.range AS INTEGER) + 1) * b.w AS upper, CAST(coalesce(c.n, 0) AS BIGINT) AS reviews
FROM range({bins}) r CROSS JOIN b LEFT JOIN c ON c.bin = r.range""")


REVIEW_LENGTH_HISTOGRAM = _histogram("review_text_length", 50)
PRICE_HISTOGRAM = _histogram("price_usd_final", 50)

SEEDED_REVIEW_SAMPLE = _with_master("""
SELECT review_id, product_id, rating, skin_type, raw_text FROM review_master
ORDER BY sha256('42:' || review_id), review_id LIMIT 1000""")

TABLE_OVERVIEW_TYPES = {
    "author_id": "STRING", "product_id": "STRING", "product_name_final": "STRING", "brand_name_final": "STRING",
    "rating": "DOUBLE", "rating_category": "STRING", "is_recommended": "DOUBLE", "helpfulness": "DOUBLE",
    "total_feedback_count": "DOUBLE", "total_neg_feedback_count": "DOUBLE", "total_pos_feedback_count": "DOUBLE",
    "submission_time": "TIMESTAMP_NTZ", "review_title": "STRING", "review_text": "STRING", "raw_text": "STRING",
    "review_text_length": "INT", "raw_text_length": "INT", "has_title": "INT", "skin_tone": "STRING",
    "eye_color": "STRING", "skin_type": "STRING", "hair_color": "STRING", "price_usd_final": "DOUBLE",
    "brand_id": "DOUBLE", "loves_count": "DOUBLE", "product_rating": "DOUBLE", "product_review_count": "DOUBLE",
    "size": "STRING", "variation_type": "STRING", "variation_value": "STRING", "ingredients": "STRING",
    "limited_edition": "BIGINT", "new": "BIGINT", "online_only": "BIGINT", "out_of_stock": "BIGINT",
    "retailer_exclusive": "BIGINT", "highlights": "STRING", "primary_category": "STRING",
    "secondary_category": "STRING", "tertiary_category": "STRING", "child_count": "DOUBLE",
    "child_max_price": "DOUBLE", "child_min_price": "DOUBLE",
}
TABLE_OVERVIEW = _with_master(" " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) AS row_count, count({c}) AS non_null, "
    f"count(DISTINCT {c}) AS distinct_count FROM review_master" for c, t in TABLE_OVERVIEW_TYPES.items()))

INVALID_RECOMMEND_REQUESTS = """
SELECT request_id, CASE WHEN concern IS NULL THEN 'missing_concern'
  WHEN skin_type IS NULL THEN 'missing_skin_type' WHEN min_price < 0 THEN 'negative_min_price'
  WHEN max_price < 0 THEN 'negative_max_price' ELSE 'top_n_out_of_range' END AS reason
FROM (SELECT DISTINCT * FROM recommend_requests)
WHERE concern IS NULL OR skin_type IS NULL OR min_price < 0 OR max_price < 0
  OR (top_n IS NOT NULL AND (top_n < 1 OR top_n > 20))
"""

FEATURE_IMPORTANCE = """
SELECT feature, count(*) AS splits, sum(coalesce(gain, 0)) AS total_gain,
  CAST(row_number() OVER (ORDER BY sum(coalesce(gain, 0)) DESC, feature) AS INTEGER) AS rank
FROM (SELECT DISTINCT * FROM ranker_nodes) WHERE feature IS NOT NULL GROUP BY feature
"""

# ---------------------------------------------------------------- mining

_CLEAN = _collapse(f"regexp_replace({_no_urls('raw_text')}, '[^a-z{WS}]', ' ', 'g')")
_NORMALIZED = _collapse(_no_urls("raw_text"))

_MINING_CTES = f"""
, texts AS (
  SELECT *, {_NORMALIZED} AS normalized_text, {_CLEAN} AS clean_text FROM review_master WHERE length(raw_text) > 0
), lex AS (
  SELECT DISTINCT kind, label, label_order, lower(trim(phrase)) AS phrase, phrase_order FROM concern_lexicon
), rule AS (
  SELECT t.review_id, l.label AS concern, arg_min(l.phrase, l.phrase_order) AS matched_phrase
  FROM texts t JOIN lex l ON l.kind = 'concern' AND regexp_full_match(l.phrase, '[a-z ]+')
    AND contains(t.clean_text, l.phrase)
  GROUP BY t.review_id, l.label
), ctx0 AS (
  SELECT r.*, t.clean_text,
    instr(' ' || t.clean_text || ' ', ' ' || r.matched_phrase || ' ') AS pos
  FROM rule r JOIN texts t USING (review_id)
), ctx AS (
  SELECT review_id, concern, matched_phrase, clean_text,
    CASE WHEN pos = 0 THEN clean_text ELSE array_to_string(list_slice(string_split(clean_text, ' '),
      greatest(1, nb + 1 - 6), nb + len(string_split(matched_phrase, ' ')) + 6), ' ') END AS local_context
  FROM (SELECT *, length(substr(clean_text, 1, pos - 1))
                  - length(replace(substr(clean_text, 1, pos - 1), ' ', '')) AS nb FROM ctx0)
), labelled AS (
  SELECT c.review_id, c.concern, c.matched_phrase, c.local_context,
    coalesce((SELECT arg_min(l.label, l.label_order) FROM lex l
              WHERE l.kind = 'effect' AND contains(c.local_context, l.phrase)), 'unknown') AS effect_label,
    coalesce((SELECT arg_min(l.label, l.label_order) FROM lex l
              WHERE l.kind = 'area' AND contains(c.local_context, l.phrase)), 'unknown') AS area
  FROM ctx c
), emb AS (
  SELECT text_md5, any_value(vector) AS vector FROM text_embeddings GROUP BY text_md5
), sem AS (
  SELECT review_id, concern, concern_order, score FROM (
    SELECT t.review_id, p.concern, p.concern_order,
      list_dot_product(CAST(e.vector AS DOUBLE[]), CAST(p.vector AS DOUBLE[]))
        / (sqrt(list_dot_product(CAST(e.vector AS DOUBLE[]), CAST(e.vector AS DOUBLE[])))
           * sqrt(list_dot_product(CAST(p.vector AS DOUBLE[]), CAST(p.vector AS DOUBLE[])))) AS score
    FROM texts t JOIN emb e ON md5(t.review_text) = e.text_md5 CROSS JOIN concern_prototypes p)
  WHERE score >= 0.40
), mention_base AS (
  SELECT l.review_id, l.concern, l.matched_phrase, l.local_context, l.effect_label, l.area,
    1 AS matched_by_rule_based,
    CASE WHEN EXISTS (SELECT 1 FROM sem s WHERE s.review_id = l.review_id AND s.concern = l.concern)
      THEN 1 ELSE 0 END AS semantic_hit
  FROM labelled l
  UNION ALL
  SELECT s.review_id, s.concern, NULL, t.clean_text, 'unknown', 'unknown', 0, 1
  FROM sem s JOIN texts t USING (review_id)
  WHERE NOT EXISTS (SELECT 1 FROM rule r WHERE r.review_id = s.review_id AND r.concern = s.concern)
), mentions AS (
  SELECT t.review_id, t.author_id, t.product_id, t.product_name_final, t.brand_name_final, t.skin_type, t.rating,
    t.rating_category, t.is_recommended, t.primary_category, t.secondary_category, t.raw_text,
    t.normalized_text, t.clean_text, m.concern, m.matched_phrase, m.local_context, m.effect_label, m.area,
    CAST(m.matched_by_rule_based AS INTEGER) AS matched_by_rule_based, 1 AS matched_by_semantic,
    CAST(m.semantic_hit AS INTEGER) AS semantic_hit,
    least(CASE WHEN m.matched_phrase IS NOT NULL THEN c2 + 0.2::DOUBLE ELSE c2 END, 1.0::DOUBLE)
      AS concern_confidence
  FROM (SELECT *, CASE WHEN effect_label <> 'unknown' THEN c1 + 0.2::DOUBLE ELSE c1 END AS c2
        FROM (SELECT *, CASE WHEN matched_by_rule_based = 1 THEN 0.6::DOUBLE ELSE 0.3::DOUBLE END AS c1
              FROM mention_base)) m
  JOIN texts t USING (review_id)
), features AS (
  SELECT t.*, coalesce((SELECT list_sort(list(DISTINCT r.concern)) FROM rule r WHERE r.review_id = t.review_id),
                       []) AS rule_based_concerns,
    coalesce((SELECT list(s.concern ORDER BY s.concern_order) FROM sem s WHERE s.review_id = t.review_id), [])
      AS semantic_concerns
  FROM texts t
)
"""


def _with_mining(body: str) -> str:
    return _with_master(_MINING_CTES + body)


NORMALIZE_REVIEW_TEXT = _with_mining("SELECT review_id, raw_text, normalized_text, clean_text FROM texts")
RULE_CONCERN_MATCHES = _with_mining("SELECT review_id, concern, matched_phrase FROM rule")
MENTION_CONTEXT_LABELS = _with_mining(
    "SELECT review_id, concern, matched_phrase, local_context, effect_label, area FROM labelled")
SEMANTIC_CONCERN_TAGS = _with_mining("SELECT review_id, concern, concern_order, score FROM sem")
MINE_REVIEW_CONCERNS = _with_mining("SELECT * FROM mentions")
BUILD_REVIEW_TEXT_FEATURES = _with_mining("""
SELECT review_id, author_id, product_id, product_name_final, brand_name_final, rating, rating_category,
  is_recommended, skin_type, primary_category, secondary_category, review_title, review_text, raw_text,
  normalized_text, clean_text, review_text_length, raw_text_length, has_title, rule_based_concerns,
  semantic_concerns, list_sort(list_distinct(list_concat(rule_based_concerns, semantic_concerns))) AS final_concerns,
  CAST(len(list_distinct(list_concat(rule_based_concerns, semantic_concerns))) AS INTEGER) AS concern_count
FROM features""")
CONCERN_COVERAGE = _with_mining("""
SELECT count(*) AS reviews, avg(CASE WHEN len(rule_based_concerns) > 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS rule_coverage,
  avg(CASE WHEN len(rule_based_concerns) + len(semantic_concerns) > 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS final_coverage,
  avg(CASE WHEN len(semantic_concerns) > 0 AND len(rule_based_concerns) = 0 THEN 1.0 ELSE 0.0 END)::DOUBLE
    AS semantic_only_share,
  1.0::DOUBLE - avg(CASE WHEN len(rule_based_concerns) + len(semantic_concerns) > 0 THEN 1.0 ELSE 0.0 END)::DOUBLE
    AS no_label_share
FROM features""")
CONCERN_FREQUENCY = _with_mining("""
SELECT p.concern,
  (SELECT count(*) FROM features f WHERE list_contains(f.rule_based_concerns, p.concern)) AS rule_reviews,
  (SELECT count(*) FROM features f WHERE list_contains(f.rule_based_concerns, p.concern)
      OR list_contains(f.semantic_concerns, p.concern)) AS final_reviews,
  (SELECT count(*) FROM features f WHERE list_contains(f.rule_based_concerns, p.concern)
      OR list_contains(f.semantic_concerns, p.concern))::DOUBLE / (SELECT count(*) FROM features) AS final_share
FROM concern_prototypes p""")
EFFECT_LABEL_DISTRIBUTION = _with_mining("""
SELECT effect_label, count(*) AS mentions, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM mentions GROUP BY effect_label""")
AREA_DISTRIBUTION = _with_mining("""
SELECT area, count(*) AS mentions, count(*)::DOUBLE / sum(count(*)) OVER () AS share FROM mentions GROUP BY area""")
BRAND_CONCERN_EFFECTIVENESS = _with_mining("""
SELECT brand_name_final, concern, count(*) AS mentions, count(DISTINCT review_id) AS reviews,
  avg(CASE WHEN effect_label = 'helped' THEN 1.0 ELSE 0.0 END)::DOUBLE AS helped_ratio,
  avg(CASE WHEN effect_label = 'worsened' THEN 1.0 ELSE 0.0 END)::DOUBLE AS worsened_ratio,
  avg(rating) AS mean_rating
FROM mentions WHERE brand_name_final IS NOT NULL GROUP BY brand_name_final, concern""")

# ---------------------------------------------------------------- scoring

_SCORING_CTES = """
, agg0 AS (
  SELECT product_id, concern, coalesce(skin_type, 'Unknown') AS skin_type,
    min(product_name_final) AS product_name, min(brand_name_final) AS brand_name,
    min(primary_category) AS primary_category, min(secondary_category) AS secondary_category,
    avg((coalesce(rating, 3.0::DOUBLE) - 1.0::DOUBLE) / 4.0::DOUBLE
        * CASE effect_label WHEN 'helped' THEN 1.0::DOUBLE WHEN 'worsened' THEN -1.5::DOUBLE
                            WHEN 'target_only' THEN 0.3::DOUBLE ELSE 0.0::DOUBLE END
        * concern_confidence) AS mean_weighted_score,
    avg(coalesce(rating, 3.0::DOUBLE)) AS mean_rating, count(*) AS review_count,
    count(*) FILTER (WHERE effect_label = 'helped') AS helped_count,
    count(*) FILTER (WHERE effect_label = 'worsened') AS worsened_count,
    avg(concern_confidence) AS mean_confidence
  FROM mentions WHERE product_id IS NOT NULL GROUP BY ALL
), aggs AS (
  SELECT *, ln(1 + review_count) / 10.0::DOUBLE AS review_count_bonus,
    helped_count::DOUBLE / greatest(review_count, 1) AS helped_ratio,
    worsened_count::DOUBLE / greatest(review_count, 1) AS worsened_ratio,
    helped_count::DOUBLE / greatest(review_count, 1) - worsened_count::DOUBLE / greatest(review_count, 1)
      AS net_effect_ratio,
    mean_weighted_score + ln(1 + review_count) / 10.0::DOUBLE AS aggregate_score
  FROM agg0
), vocab AS (
  SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT column_name, value FROM (
    SELECT 'concern' AS column_name, coalesce(concern, 'Unknown') AS value FROM aggs
    UNION ALL SELECT 'skin_type', coalesce(skin_type, 'Unknown') FROM aggs
    UNION ALL SELECT 'primary_category', coalesce(primary_category, 'Unknown') FROM aggs
    UNION ALL SELECT 'secondary_category', coalesce(secondary_category, 'Unknown') FROM aggs))
), coded AS (
  SELECT a.*, vc.code AS concern_enc, vs.code AS skin_type_enc, vp.code AS primary_category_enc,
    vq.code AS secondary_category_enc, CAST(vc.code AS VARCHAR) || '_' || CAST(vs.code AS VARCHAR) AS query_id
  FROM aggs a
  JOIN vocab vc ON vc.column_name = 'concern' AND vc.value = coalesce(a.concern, 'Unknown')
  JOIN vocab vs ON vs.column_name = 'skin_type' AND vs.value = coalesce(a.skin_type, 'Unknown')
  JOIN vocab vp ON vp.column_name = 'primary_category' AND vp.value = coalesce(a.primary_category, 'Unknown')
  JOIN vocab vq ON vq.column_name = 'secondary_category' AND vq.value = coalesce(a.secondary_category, 'Unknown')
), qvocab AS (
  SELECT 'query_id' AS column_name, query_id AS value,
    CAST(row_number() OVER (ORDER BY query_id) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT query_id FROM coded)
), scoring AS (
  SELECT c.*, q.code AS query_id_enc,
    CASE WHEN worsened_ratio > 0.30 OR helped_ratio < 0.10 THEN 0 WHEN helped_ratio < 0.35 THEN 1
         WHEN helped_ratio < 0.60 THEN 2 WHEN mean_rating >= 3.5 THEN 3 ELSE 1 END AS relevance_label,
    ln(1 + review_count) AS log_review_count, sqrt(review_count) AS sqrt_review_count,
    mean_rating * helped_ratio AS rating_x_helped, mean_rating * net_effect_ratio AS rating_x_net,
    mean_confidence * mean_weighted_score AS confidence_x_score, helped_ratio * mean_confidence AS helped_x_confidence,
    mean_weighted_score * ln(1 + review_count) AS score_x_log_reviews,
    helped_ratio * helped_ratio AS helped_sq, worsened_ratio * worsened_ratio AS worsened_sq
  FROM coded c JOIN qvocab q ON q.value = c.query_id
)
"""


def _with_scoring(body: str) -> str:
    return _with_mining(_SCORING_CTES + body)


PRODUCT_CONCERN_AGGREGATES = _with_scoring("""
SELECT product_id, concern, skin_type, product_name, brand_name, primary_category, secondary_category,
  mean_weighted_score, mean_rating, review_count, helped_count, worsened_count, mean_confidence,
  review_count_bonus, helped_ratio, worsened_ratio, net_effect_ratio, aggregate_score FROM aggs""")
FEATURE_ENCODERS = _with_scoring("SELECT * FROM vocab UNION ALL SELECT * FROM qvocab")
BUILD_SCORING_TABLE = _with_scoring("""
SELECT product_id, concern, skin_type, product_name, brand_name, primary_category, secondary_category,
  mean_weighted_score, mean_rating, review_count, helped_count, worsened_count, mean_confidence,
  review_count_bonus, helped_ratio, worsened_ratio, net_effect_ratio, aggregate_score,
  CAST(relevance_label AS INTEGER) AS relevance_label, log_review_count, sqrt_review_count, rating_x_helped,
  rating_x_net, confidence_x_score, helped_x_confidence, score_x_log_reviews, helped_sq, worsened_sq,
  concern_enc, skin_type_enc, primary_category_enc, secondary_category_enc, query_id, query_id_enc
FROM scoring""")
QUERY_GROUP_SIZES = _with_scoring("""
SELECT query_id, query_id_enc, concern, skin_type, count(*) AS rows FROM scoring GROUP BY ALL""")
RELEVANCE_LABEL_DISTRIBUTION = _with_scoring("""
SELECT CAST(relevance_label AS INTEGER) AS relevance_label, count(*) AS rows,
  count(*)::DOUBLE / sum(count(*)) OVER () AS share FROM scoring GROUP BY relevance_label""")
RECOMMEND_FACETS = _with_scoring("""
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value) - 1 AS INTEGER) AS position
FROM (SELECT DISTINCT 'concern' AS facet, concern AS value FROM scoring WHERE concern IS NOT NULL
      UNION SELECT 'skin_type', skin_type FROM scoring WHERE skin_type IS NOT NULL
      UNION SELECT 'category', secondary_category FROM scoring WHERE secondary_category IS NOT NULL)""")
TOP_PRODUCTS_PER_GROUP = _with_scoring("""
SELECT concern, skin_type,
  CAST(row_number() OVER (PARTITION BY concern, skin_type ORDER BY aggregate_score DESC, product_id) AS INTEGER)
    AS rank, product_id, product_name, aggregate_score, review_count, helped_ratio
FROM scoring WHERE review_count >= 3 QUALIFY rank <= 10""")
LOW_VARIANCE_FEATURES = _with_scoring(" " + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, var_pop({f}::DOUBLE) AS variance, "
    f"coalesce(var_pop({f}::DOUBLE) < 0.001, false) AS flagged FROM scoring" for f in MODEL_FEATURES))
ATTACH_MEDIAN_PRICE = _with_scoring("""
, prices AS (SELECT product_id, median(price_usd_final) AS price FROM review_master
             WHERE price_usd_final IS NOT NULL GROUP BY product_id),
priced AS (SELECT s.product_id, s.concern, s.skin_type, p.price FROM scoring s LEFT JOIN prices p USING (product_id))
SELECT product_id, concern, skin_type,
  coalesce(price, (SELECT median(price) FROM priced WHERE price IS NOT NULL)) AS price_usd_final FROM priced""")


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL."""
    return {
        "build_review_master": REVIEW_MASTER,
        "build_product_master": PRODUCT_MASTER,
        "typed_product_catalog": TYPED_PRODUCT_CATALOG,
        "typed_review_rows": TYPED_REVIEW_ROWS,
        "rejected_review_rows": REJECTED_REVIEW_ROWS,
        "review_duplicate_count": REVIEW_DUPLICATE_COUNT,
        "orphan_review_audit": ORPHAN_REVIEW_AUDIT,
        "null_profile": NULL_PROFILE,
        "table_overview": TABLE_OVERVIEW,
        "rating_distribution": RATING_DISTRIBUTION,
        "skin_type_distribution": SKIN_TYPE_DISTRIBUTION,
        "recommend_rate_by_rating": RECOMMEND_RATE_BY_RATING,
        "skin_type_summary": SKIN_TYPE_SUMMARY,
        "product_summary": PRODUCT_SUMMARY,
        "most_reviewed_products": MOST_REVIEWED_PRODUCTS,
        "top_rated_products": TOP_RATED_PRODUCTS,
        "brand_summary": BRAND_SUMMARY,
        "skin_type_category_crosstab": SKIN_TYPE_CATEGORY_CROSSTAB,
        "length_by_sentiment": LENGTH_BY_SENTIMENT,
        "numeric_summary": NUMERIC_SUMMARY,
        "review_length_histogram": REVIEW_LENGTH_HISTOGRAM,
        "price_histogram": PRICE_HISTOGRAM,
        "seeded_review_sample": SEEDED_REVIEW_SAMPLE,
        "normalize_review_text": NORMALIZE_REVIEW_TEXT,
        "rule_concern_matches": RULE_CONCERN_MATCHES,
        "mention_context_labels": MENTION_CONTEXT_LABELS,
        "semantic_concern_tags": SEMANTIC_CONCERN_TAGS,
        "mine_review_concerns": MINE_REVIEW_CONCERNS,
        "build_review_text_features": BUILD_REVIEW_TEXT_FEATURES,
        "concern_coverage": CONCERN_COVERAGE,
        "concern_frequency": CONCERN_FREQUENCY,
        "effect_label_distribution": EFFECT_LABEL_DISTRIBUTION,
        "area_distribution": AREA_DISTRIBUTION,
        "brand_concern_effectiveness": BRAND_CONCERN_EFFECTIVENESS,
        "product_concern_aggregates": PRODUCT_CONCERN_AGGREGATES,
        "feature_encoders": FEATURE_ENCODERS,
        "build_scoring_table": BUILD_SCORING_TABLE,
        "query_group_sizes": QUERY_GROUP_SIZES,
        "relevance_label_distribution": RELEVANCE_LABEL_DISTRIBUTION,
        "recommend_facets": RECOMMEND_FACETS,
        "top_products_per_group": TOP_PRODUCTS_PER_GROUP,
        "low_variance_features": LOW_VARIANCE_FEATURES,
        "attach_median_price": ATTACH_MEDIAN_PRICE,
    }
