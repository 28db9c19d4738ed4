"""Research-or-editorial classification of catalogue journal works.

The steps follow the classifier: keep journal articles and reviews from 2014
on, derive ten integer features, score them, zero the probability of
supplement or meeting issues and of paratext, and label research at a
threshold. Every step is a projection or a filter, so a whole classification
runs as one pipelined stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.doi import strip_doi_prefix
from scriptorium.functions.pages import page_count
from scriptorium.functions.text import word_count

# The ten features in the order the scorer reads them.
FEATURE_NAMES = (
    "author_count",
    "has_license",
    "is_referenced_by_count",
    "references_count",
    "has_funder",
    "page_count",
    "has_abstract",
    "title_word_length",
    "inst_count",
    "has_oa_url",
)

ELIGIBLE_SOURCE_TYPE = "journal"
ELIGIBLE_TYPES = ("article", "review")
MIN_PUBLICATION_YEAR = 2014

# An issue label containing either term marks a supplement or meeting issue.
OVERRIDE_ISSUE_PATTERN = "sup|meet"
RESEARCH_THRESHOLD = 0.5


def eligibility_conditions(
    source_type: str = ELIGIBLE_SOURCE_TYPE,
    types: Sequence[str] = ELIGIBLE_TYPES,
    min_year: int = MIN_PUBLICATION_YEAR,
) -> Column:
    """The eligibility conjunction; null when any input on the way is null."""
    return (
        (F.col("primary_location.source.type") == source_type)
        & F.col("type").isin(*types)
        & (F.col("publication_year") >= min_year)
    )


def eligible(**criteria) -> Column:
    """Eligibility as a boolean column; case-sensitive, and null anywhere gives false."""
    return F.coalesce(eligibility_conditions(**criteria), F.lit(False))


def filter_journal_articles(works: DataFrame, **criteria) -> DataFrame:
    """Keep catalogue works from a journal source, of an eligible type and year.

    The bare conjunction is used so each comparison reaches the Parquet scan
    as a pushed filter; a filter drops rows whose condition is null anyway.
    """
    return works.where(eligibility_conditions(**criteria))


def _flag(condition: Column) -> Column:
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("long")


def _count(col: Column) -> Column:
    return F.coalesce(F.array_size(col), F.lit(0)).cast("long")


def feature_columns() -> dict[str, Column]:
    """The ten features as columns over a catalogue work row."""
    return {
        "author_count": _count(F.col("authorships")),
        "has_license": _flag(F.length("license") > 0),
        "is_referenced_by_count": F.coalesce(F.col("cited_by_count"), F.lit(0)).cast("long"),
        "references_count": _count(F.col("referenced_works")),
        "has_funder": _flag(F.size("grants") > 0),
        "page_count": page_count(F.col("biblio.first_page"), F.col("biblio.last_page")),
        "has_abstract": _flag(F.size("abstract_inverted_index") > 0),
        "title_word_length": word_count(F.col("title")),
        "inst_count": F.coalesce(F.col("institutions_distinct_count"), F.lit(0)).cast("long"),
        "has_oa_url": _flag(F.col("open_access.is_oa")),
    }


def work_features(works: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Features and override inputs of eligible works, with the columns of ``feature_rows``."""
    return feature_rows(filter_journal_articles(works), keep)


def feature_rows(works: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Features and override inputs of every work, eligible or not.

    Returns ``openalex_id``, ``doi`` (prefix stripped), the ten features,
    ``issue`` and ``is_paratext`` (false when null), followed by any ``keep``
    columns of the input.
    """
    feats = feature_columns()
    return works.select(
        F.col("id").alias("openalex_id"),
        strip_doi_prefix(F.col("doi")).alias("doi"),
        *[feats[name].alias(name) for name in FEATURE_NAMES],
        F.col("biblio.issue").alias("issue"),
        F.coalesce(F.col("is_paratext"), F.lit(False)).alias("is_paratext"),
        *[F.col(c) for c in keep],
    )


def issue_override(issue: Column) -> Column:
    """True when the lower-cased issue label mentions a supplement or meeting."""
    return F.coalesce(F.lower(issue).rlike(OVERRIDE_ISSUE_PATTERN), F.lit(False))


def overridden_probability(p: Column, issue: Column, is_paratext: Column) -> Column:
    """Zero the probability of supplement or meeting issues and of paratext."""
    zero = issue_override(issue) | F.coalesce(is_paratext, F.lit(False))
    return F.when(zero, F.lit(0.0)).otherwise(p)


def research_label(proba: Column, threshold: float = RESEARCH_THRESHOLD) -> Column:
    """True at or above the threshold; NaN and null are not research.

    Spark orders NaN above every number, so NaN is excluded explicitly.
    """
    return F.coalesce((proba >= F.lit(threshold)) & ~F.isnan(proba), F.lit(False))


def classify_features(
    features: DataFrame,
    probability: Column,
    threshold: float = RESEARCH_THRESHOLD,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Overrides and label on top of a raw probability column.

    ``probability`` is evaluated over ``features``; it is only computed for
    rows that no override zeroes, because ``when`` short-circuits.
    """
    proba = overridden_probability(probability, F.col("issue"), F.col("is_paratext"))
    return features.select(
        "openalex_id",
        "doi",
        proba.alias("proba"),
        *[F.col(c) for c in keep],
    ).select(
        "openalex_id",
        "doi",
        research_label(F.col("proba"), threshold).alias("is_research"),
        "proba",
        *[F.col(c) for c in keep],
    )
