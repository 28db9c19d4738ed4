"""Shared pieces of the SQL that states what the jobs return.

The SQL is written for DuckDB over the input tables registered as views under
their own names. It spells each rule out in plain SQL, as an independent
statement of the result the Spark jobs must produce; the tests run both and
compare.
"""

from __future__ import annotations

# Unicode White_Space characters plus U+001C..U+001F, as a regex class body.
WHITE = r"\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def word_count_sql(col: str) -> str:
    return f"coalesce(len(regexp_extract_all({col}, '[^{WHITE}]+')), 0)"


def fold_spacing_sql(col: str) -> str:
    return f"lower(trim(regexp_replace({col}, '[{WHITE}]+', ' ', 'g')))"


def fold_identifier_sql(col: str) -> str:
    return f"lower(regexp_replace({col}, '^[{WHITE}]+|[{WHITE}]+$', '', 'g'))"


def date_sql(parts: str) -> str:
    """Date of a ``date_parts`` list (first inner list only), or null."""
    p = f"({parts})[1]"
    ok = (
        f"(len({p}) BETWEEN 1 AND 3 AND regexp_full_match({p}[1], '[0-9]{{4}}') "
        f"AND list_bool_and(list_transform({p}, lambda x: x IS NOT NULL AND regexp_full_match(x, '[0-9]+'))) "
        f"AND {p}[1] <> '0000')"
    )
    month = f"CASE WHEN len({p}) >= 2 THEN try_cast({p}[2] AS BIGINT) ELSE 1 END"
    day = f"CASE WHEN len({p}) >= 3 THEN try_cast({p}[3] AS BIGINT) ELSE 1 END"
    text = f"{p}[1] || '-' || lpad(CAST({month} AS VARCHAR), 2, '0') || '-' || lpad(CAST({day} AS VARCHAR), 2, '0')"
    return (f"CASE WHEN {ok} AND {month} BETWEEN 1 AND 12 AND {day} BETWEEN 1 AND 31 "
            f"THEN try_strptime({text}, '%Y-%m-%d')::DATE END")


def page_count_sql(first: str, last: str) -> str:
    s = f"(CASE WHEN len({first}) > 0 AND len({last}) > 0 THEN {first} || '-' || {last} ELSE {first} END)"
    c = (f"regexp_replace(regexp_replace(regexp_replace(regexp_replace({s}, '\\.e\\pN*', '', 'g'), "
         f"'\\.\\pN*', '', 'g'), '(\\pN)e\\pN*', '\\1', 'g'), '[^\\pN-]', '', 'g')")
    c = c.replace("\\pN", "\\p{Nd}")
    tokens = f"list_transform(regexp_extract_all({c}, '-*[0-9]+'), lambda x: try_cast(replace(x, '--', '') AS BIGINT))"
    total = f"list_sum(list_transform({tokens}, lambda x: x::HUGEINT))"
    readable = (f"(len({first}) > 0 AND contains({s}, '-') AND "
                f"regexp_full_match({c}, '-*(0+|[1-9][0-9]*)(-+(0+|[1-9][0-9]*))*') "
                f"AND list_bool_and(list_transform({tokens}, lambda x: x IS NOT NULL)) "
                f"AND abs({total}) + 1 <= 9223372036854775807)")
    return f"CAST(CASE WHEN coalesce({readable}, false) THEN abs({total}) + 1 ELSE 1 END AS BIGINT)"


def flag_sql(cond: str) -> str:
    return f"CAST(CASE WHEN {cond} THEN 1 ELSE 0 END AS BIGINT)"


ELIGIBLE_SQL = ("primary_location.source.type = 'journal' AND type IN ('article', 'review') "
                "AND publication_year >= 2014")

FEATURES_SELECT = f"""
    id AS openalex_id,
    ltrim(doi, 'https://doi.org/') AS doi,
    CAST(coalesce(len(authorships), 0) AS BIGINT) AS author_count,
    {flag_sql("len(license) > 0")} AS has_license,
    CAST(coalesce(cited_by_count, 0) AS BIGINT) AS is_referenced_by_count,
    CAST(coalesce(len(referenced_works), 0) AS BIGINT) AS references_count,
    {flag_sql("len(grants) > 0")} AS has_funder,
    {page_count_sql("biblio.first_page", "biblio.last_page")} AS page_count,
    {flag_sql("cardinality(abstract_inverted_index) > 0")} AS has_abstract,
    CAST({word_count_sql("title")} AS BIGINT) AS title_word_length,
    CAST(coalesce(institutions_distinct_count, 0) AS BIGINT) AS inst_count,
    {flag_sql("open_access.is_oa")} AS has_oa_url,
    biblio.issue AS issue,
    coalesce(is_paratext, false) AS is_paratext"""

FEATURE_ORDER = ("author_count", "has_license", "is_referenced_by_count", "references_count", "has_funder",
                 "page_count", "has_abstract", "title_word_length", "inst_count", "has_oa_url")


def _weight(k: int) -> str:
    return f"(SELECT weight FROM scorer_weights WHERE position = {k})"


Z_SQL = "(" + " + ".join([_weight(0)] + [f"{_weight(k)} * {n}" for k, n in enumerate(FEATURE_ORDER, 1)]) + ")"

OVERRIDE_SQL = "(coalesce(regexp_matches(lower(issue), 'sup|meet'), false) OR is_paratext)"


def classified_cte(source: str = "catalog_works", extra: str = "") -> str:
    """CTEs ``feats``, ``scored`` and ``classified`` over ``source``; ``extra`` adds carried columns."""
    carry = f", {extra}" if extra else ""
    return f"""
feats AS (SELECT {FEATURES_SELECT}{carry} FROM {source} WHERE {ELIGIBLE_SQL}),
scored AS (SELECT *, {Z_SQL} AS z FROM feats),
scored_p AS (SELECT *, 1.0 / (1.0 + exp(-z)) AS p FROM scored),
classified AS (
  SELECT *, CASE WHEN {OVERRIDE_SQL} THEN 0.0 ELSE p END AS proba FROM scored_p),
labelled AS (SELECT *, coalesce(proba >= 0.5 AND NOT isnan(proba), false) AS is_research FROM classified)"""


REGISTRY_WINNERS_CTE = """
winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, lower(doi) AS doi_key,
           row_number() OVER (PARTITION BY lower(doi)
                              ORDER BY indexed.timestamp DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM registry_works) WHERE rn = 1)"""

CATALOG_LATEST_CTE = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_date DESC, updated DESC) AS rn
    FROM catalog_works) WHERE rn = 1)"""

CATALOG_DOI_KEY_SQL = ("nullif(regexp_replace(lower({col}), '^(https://doi\\.org/|http://dx\\.doi\\.org/|doi:)', ''), "
                       "'')")

RESOLVED_LABELS_CTE = """
votes AS (SELECT DISTINCT * FROM work_labels WHERE is_research IS NOT NULL),
resolved AS (
  SELECT work_id, count(*) AS labels, count(*) FILTER (WHERE is_research) AS research_votes,
         CASE WHEN 2 * count(*) FILTER (WHERE is_research) > count(*) THEN true
              WHEN 2 * count(*) FILTER (WHERE is_research) < count(*) THEN false END AS is_research
  FROM votes GROUP BY work_id)"""
