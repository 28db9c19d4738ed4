"""Reports that relate works to each other: by shared references, institutions, journals and cited titles.

Pairs are the costly part. Where one value joins very many works, their pairs are
never built from all of them: common references are compared as sets, long lists of
institutions are cut into blocks that different tasks pair up, and titles are looked
up through their rarest words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.functions.dates import date_parts_to_date
from scriptorium.functions.text import fold_identifier
from scriptorium.operators.versions import catalog_latest, registry_winners
from scriptorium.session import checkpoint_root


def _count() -> Column:
    return F.count(F.lit(1))


def _tasks(df: DataFrame, pairs: float | None, each: int) -> int:
    """Over how many tasks to spread ``pairs``, about ``each`` to a task, so that a task's memory doesn't grow with the table."""
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil((pairs or 0) / each))


def related_works(catalog: DataFrame, top: int = 10, common: int = 1000, each: int = 1_000_000) -> DataFrame:
    """``(id, rank, related_id, shared, similarity)``: the ``top`` works that share most references with each work.

    References cited by more than ``common`` works are compared as sets: works with the
    same set of them are alike, so each set needs only its few best partners. Adding them to the pairs that
    rarer references give is exact. The pairs are counted first and dealt over tasks, about ``each`` to a task.
    """
    refs = F.array_except(F.array_distinct(F.filter("referenced_works", lambda r: r.isNotNull())), F.array("id"))
    works = catalog_latest(catalog, ["referenced_works"]).select("id", refs.alias("refs")).where(F.size("refs") > 0)
    checkpoint_root(catalog.sparkSession)
    works = works.checkpoint()
    edges = works.select("id", F.explode("refs").alias("ref"))
    uses = edges.groupBy("ref").agg(_count().alias("n")).where("n > 1")
    pairs, most = uses.agg(F.sum(F.when(F.col("n") <= common, F.col("n") * F.col("n"))), F.max("n")).first()
    tasks = _tasks(works, pairs, each)
    edges = edges.join(uses, "ref")

    rare = edges.where(F.col("n") <= common).select("ref", "id").repartition(tasks, "ref")
    pairs = rare.join(rare.withColumnRenamed("id", "related_id"), "ref").where("id <> related_id").select("id", "related_id")
    count = lambda side: pairs.repartition(tasks, side).groupBy("id", "related_id").agg(_count().alias("shared"))
    found = count("id") if (most or 0) <= common else _with_common(
        count("related_id"), edges.where(F.col("n") > common), top, tasks)
    order = Window.partitionBy("id").orderBy(F.desc("shared"), "related_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = lambda key, out: works.select(F.col("id").alias(key), F.size("refs").alias(out))
    return ranked.join(sizes("id", "own"), "id").join(sizes("related_id", "other"), "related_id").select(
        "id", "rank", "related_id", "shared", (F.col("shared") / (F.col("own") + F.col("other") - F.col("shared"))).alias("similarity"))


def _with_common(pairs: DataFrame, edges: DataFrame, top: int, tasks: int) -> DataFrame:
    """Adds the common references in ``edges`` to ``pairs``, and the best partners that only they give."""
    sets = edges.groupBy("id").agg(F.array_sort(F.collect_set("ref")).alias("common"))
    of = lambda side: sets.select(F.col("id").alias(side), F.col("common").alias(f"{side}_set"))
    both = F.coalesce(F.size(F.array_intersect("id_set", "related_id_set")), F.lit(0))
    near = pairs.join(of("related_id"), "related_id", "left").repartition(tasks, "id").join(of("id"), "id", "left").select(
        "id", "related_id", (F.col("shared") + F.greatest(both, F.lit(0))).alias("shared"))

    # One work more than asked for, since a work is its own best partner.
    first = sets.withColumn("place", F.row_number().over(Window.partitionBy("common").orderBy("id"))).where(F.col("place") <= top + 1)
    members = first.select("common", F.explode("common").alias("ref"), "id")
    asked = first.where("place = 1").select(F.col("common").alias("asked"), F.explode("common").alias("ref"))
    partners = asked.join(members, "ref").groupBy("asked", "id").agg(_count().alias("shared"))
    best = Window.partitionBy("asked").orderBy(F.desc("shared"), "id")
    partners = partners.withColumn("place", F.row_number().over(best)).where(F.col("place") <= top + 1)
    far = sets.join(partners.select(F.col("asked").alias("common"), F.col("id").alias("related_id"), "shared"), "common").where(
        "id <> related_id").select("id", "related_id", "shared")
    return near.unionByName(far).repartition(tasks, "id").groupBy("id", "related_id").agg(F.max("shared").alias("shared"))


def _institutions(author: Column) -> Column:
    """Sorted distinct institution ids of all authors."""
    affiliations = F.flatten(F.transform(F.coalesce(author, F.array()), lambda a: F.coalesce(a["affiliation"], F.array())))
    ids = F.flatten(F.transform(affiliations, lambda a: F.coalesce(a["id"], F.array())))
    return F.array_sort(F.array_distinct(F.filter(F.transform(ids, lambda i: fold_identifier(i["id"])), lambda i: i != "")))


def _issue_year(works: DataFrame) -> DataFrame:
    return works.withColumn("year", F.year(date_parts_to_date(F.col("issued"))))


def institution_collaborations(registry: DataFrame, block: int = 100, each: int = 1_000_000) -> DataFrame:
    """``(institution_a, institution_b, works, first_year, last_year)`` of every two institutions with common works.

    A work's institutions are paired in blocks of ``block``, one row for each two blocks. The
    pairs are counted first and dealt over tasks, about ``each`` to a task: by work, to add up
    the pairs of each share of the works, then by pair.
    """
    works = _issue_year(registry_winners(registry, ("author", "issued"))).select("doi", "year", _institutions(F.col("author")).alias("ids"))
    checkpoint_root(registry.sparkSession)
    works = works.where(F.size("ids") > 1).checkpoint()
    size = F.size("ids").cast("bigint")
    tasks = _tasks(works, works.agg(F.sum(size * (size - 1) / 2)).first()[0], each)
    blocks = F.transform(F.sequence(F.lit(0), F.ceil(F.size("ids") / block).cast("int") - 1), lambda i: F.slice("ids", i * block + 1, block))
    rows = works.withColumn("blocks", blocks).select("doi", "year", F.posexplode("blocks").alias("i", "a"), "blocks")
    rows = rows.select("doi", "year", "i", "a", F.posexplode("blocks").alias("j", "b")).where("i <= j")
    rows = rows.select(F.pmod(F.xxhash64("doi", "i", "j"), F.lit(16 * tasks)).alias("share"), "year", "a", "b").repartition(tasks, "share")
    pair = F.flatten(F.transform("a", lambda x: F.transform(F.filter("b", lambda y: x < y), lambda y: F.struct(
        x.alias("institution_a"), y.alias("institution_b")))))
    pairs = rows.select("share", "year", F.explode(pair).alias("p")).select("share", "p.*", "year")
    pairs = pairs.groupBy("share", "institution_a", "institution_b").agg(
        _count().alias("works"), F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    return pairs.repartition(tasks, "institution_a", "institution_b").groupBy("institution_a", "institution_b").agg(
        F.sum("works").alias("works"), F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"))


def registry_changes(registry: DataFrame, since: str) -> DataFrame:
    """``(doi, change, changed_fields)`` of every DOI whose current record is new or other than it was at ``since``.

    Both records come from one aggregation. Values compare exactly, nested ones as a
    whole; null equals null, but no empty list.
    """
    names = sorted(c for c in registry.columns if c not in ("doi", "indexed", "source_file"))
    order, record = F.struct("indexed.timestamp", "source_file"), F.struct(*names)
    earlier = F.coalesce(F.col("indexed.timestamp") < F.unix_millis(F.lit(since).cast("timestamp")), F.lit(True))
    found = registry.groupBy(F.lower("doi").alias("doi")).agg(
        F.max_by(record, order).alias("after"), F.max_by(record, F.when(earlier, order)).alias("before"), F.bool_or(earlier).alias("known"))
    differs = F.filter(F.array(*[F.when(~F.col(f"after.{n}").eqNullSafe(F.col(f"before.{n}")), F.lit(n)) for n in names]), lambda n: n.isNotNull())
    fields = F.when(F.col("known"), differs).otherwise(F.array().cast("array<string>"))
    return found.select("doi", F.when(F.col("known"), "changed").otherwise("added").alias("change"), fields.alias("changed_fields")).where(
        (F.col("change") == "added") | (F.size("changed_fields") > 0))


def journal_impact_factors(registry: DataFrame) -> DataFrame:
    """``(issn, year, works, citations, impact)``: citations of a year to a journal's works of the two years before."""
    works = _issue_year(registry_winners(registry, ("issued", "issn", "reference"))).where(F.col("year").isNotNull())
    issn = F.array_distinct(F.filter(F.transform("issn", lambda i: F.upper(fold_identifier(i))), lambda i: i != ""))
    cited = works.select(F.col("doi").alias("cited"), F.explode(issn).alias("issn"), F.explode(F.array(F.col("year") + 1, F.col("year") + 2)).alias("year"))
    cited = cited.join(works.select("year").distinct(), "year", "left_semi")
    links = works.select("year", F.col("doi").alias("citing"), F.explode("reference.doi").alias("cited")).select(
        "year", "citing", F.lower("cited").alias("cited")).where(F.col("cited").isNotNull()).distinct()
    citations = links.join(cited, ["year", "cited"]).groupBy("issn", "year").agg(_count().alias("citations"))
    return cited.groupBy("issn", "year").agg(_count().alias("works")).join(citations, ["issn", "year"], "left").select(
        "issn", "year", "works", F.coalesce("citations", F.lit(0)).alias("citations"),
        (F.coalesce("citations", F.lit(0)) / F.col("works")).alias("impact"))


def institution_citation_profile(registry: DataFrame) -> DataFrame:
    """``(affiliation_id, works, citations, h_index, top_works, top_share)`` of every institution.

    Ranks come from counts of works by number of citations, so no group of works is ever gathered.
    """
    works = _issue_year(registry_winners(registry, ("author", "issued", "type", "is_referenced_by_count"))).select(
        "type", "year", F.col("is_referenced_by_count").alias("cited"), _institutions(F.col("author")).alias("ids"))
    same = Window.partitionBy("type", "year")
    more = F.coalesce(F.sum("n").over(same.orderBy(F.desc("cited")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = works.groupBy("type", "year", "cited").agg(_count().alias("n")).withColumns({"more": more, "all": F.sum("n").over(same)})
    least = counts.where("10 * more < all").groupBy(F.col("type").alias("_type"), F.col("year").alias("_year")).agg(F.min("cited").alias("least"))
    rated = works.join(least, F.col("type").eqNullSafe(F.col("_type")) & F.col("year").eqNullSafe(F.col("_year")))
    each = rated.select(F.explode("ids").alias("affiliation_id"), "cited", (F.col("cited") >= F.col("least")).cast("bigint").alias("top"))
    each = each.groupBy("affiliation_id", "cited").agg(_count().alias("n"), F.sum("top").alias("top"))
    at_least = F.sum("n").over(Window.partitionBy("affiliation_id").orderBy(F.desc("cited")))
    return each.withColumn("h", F.least("cited", at_least)).groupBy("affiliation_id").agg(
        F.sum("n").alias("works"), F.sum(F.col("cited") * F.col("n")).alias("citations"), F.max("h").alias("h_index"),
        F.sum("top").alias("top_works")).withColumn("top_share", F.col("top_works") / F.col("works"))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1))


def _runs(text: str, size: int) -> Column:
    """Hashes of all runs of ``size`` words in a column of words parted by spaces; empty if it has fewer."""
    words = F.split(text, " ")
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda at: F.xxhash64(F.array_join(F.slice(words, at, size), " "))))


def link_references_by_title(references: DataFrame, works: DataFrame, fewest: int = 4) -> DataFrame:
    """``(citing_doi, position, cited_doi, title_words)``: the work whose title and year a reference's text holds.

    ``references`` has ``citing_doi``, ``position`` and ``text``; ``works`` has ``doi``, ``title`` and
    ``issued``, a date. Titles of fewer than ``fewest`` words are not looked for. The longest
    title counts, then the smallest DOI. Each title is looked up by its run of ``fewest`` words that the
    fewest titles hold, so a common phrase doesn't bring all of them together. Runs and texts are looked
    up by their hashes, which keeps the many rows short; the texts themselves decide.
    """
    titles = works.select("doi", _words(F.col("title")).alias("words"), F.year("issued").cast("string").alias("year")).where(
        (F.size("words") >= fewest) & F.col("year").isNotNull())
    titles = titles.groupBy(F.array_join("words", " ").alias("title"), "year").agg(F.min("doi").alias("cited_doi"))
    runs = titles.select(F.xxhash64("title").alias("title_key"), F.explode(_runs("title", fewest)).alias("run")).distinct()
    rarest = runs.join(runs.groupBy("run").agg(_count().alias("n")), "run").groupBy("title_key").agg(F.min(F.struct("n", "run")).alias("rarest"))
    # Any run of a title finds it, so one that belongs to another title with the same hash is replaced.
    own = _runs("title", fewest)
    titles = titles.withColumn("title_key", F.xxhash64("title")).join(rarest, "title_key").select(
        F.when(F.array_contains(own, F.col("rarest.run")), F.col("rarest.run")).otherwise(own[0]).alias("run"), "title", "year", "cited_doi")

    # Repeated references are told apart by a number; their long texts are matched once.
    rows = references.where(F.length("text") > 0).withColumn("text", F.array_join(_words(F.col("text")), " "))
    texts = rows.select("text").distinct().withColumn("text_key", F.xxhash64("text"))
    looked_up = texts.select("text_key", F.explode(_runs("text", fewest)).alias("run"))
    candidates = looked_up.join(titles, "run").drop("run").distinct()
    inside = lambda part: F.concat(F.lit(" "), F.col("text"), F.lit(" ")).contains(F.concat(F.lit(" "), part, F.lit(" ")))
    found = texts.join(candidates, "text_key").where(inside(F.col("title")) & inside(F.col("year")))
    best = found.groupBy("text").agg(F.min(F.struct((-F.size(F.split("title", " "))).alias("words"), "cited_doi")).alias("best"))
    return rows.join(best, "text").select("citing_doi", "position", "best.cited_doi", (-F.col("best.words")).alias("title_words"))
