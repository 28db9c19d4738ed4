"""Finds credentials in text: known patterns, and strings whose characters look random.

Everything is a Spark expression. A pattern's matches and the text between them
give the offsets. Long unbroken strings are candidates for the entropy test: a
window slides over the string's characters, the counts of the window's
characters are updated by the one that enters and the one that leaves, and the
highest Shannon entropy of any window decides, with a threshold per character
class. Strings on the allow-list are left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
# Runs are maximal, so asking for the shortest allowed length here equals dropping shorter matches later.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Strings that look random by design but grant nothing, and strings made of words: identifiers with
# dashes in fixed places, paths, numbers, and text without any digit.
ALLOWED = (r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
           r"|^[0-9_=+/-]+$|^[^0-9]+$|^/?([a-z_-]+/)+[a-z0-9_-]*$")
KINDS = ("assign", "access", "hex", "entropy")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SPANS = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, pattern: str, kind: int, keep: Column | None = None) -> Column:
    """Offsets of a pattern's matches: the text between them and the matches themselves alternate."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    lengths = F.arrays_zip(F.transform(between, F.length).alias("gap"), F.transform(found, F.length).alias("size"))
    walked = F.aggregate(
        F.slice(lengths, 1, F.size(found)),
        F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")),
        lambda s, x: F.struct(
            (s["at"] + x["gap"] + x["size"]).alias("at"),
            F.concat(s["spans"], F.array(F.struct(
                (s["at"] + x["gap"]).alias("start"), F.lit(kind).alias("kind"),
                (s["at"] + x["gap"] + x["size"]).alias("end")))).alias("spans")),
        lambda s: s["spans"])
    return F.when(text.rlike(pattern), walked).otherwise(F.array().cast(SPANS))


def window_entropy(value: Column, window: int) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``window`` consecutive characters.

    The state holds the count of every character in the window and the sum of
    ``n * log2(n)`` over the counts; a step changes two counts and two terms.
    A value shorter than the window is one window.
    """
    width = F.least(F.length(value), F.lit(window))
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    term = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))
    zero = F.struct(F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"), F.lit(0.0).alias("sum"),
                    F.lit(None).cast("double").alias("low"))

    def step(s: Column, i: Column) -> Column:
        enters, leaves = F.get(codes, i), F.when(i >= width, F.get(codes, i - width)).otherwise(F.lit(-1))
        n_in, n_out = F.get(s["counts"], enters), F.coalesce(F.get(s["counts"], leaves), F.lit(0))
        same = enters == leaves
        total = F.when(same, s["sum"]).otherwise(
            s["sum"] + term(n_in + 1) - term(n_in) + F.when(leaves >= 0, term(n_out - 1) - term(n_out)).otherwise(0.0))
        counts = F.when(same, s["counts"]).otherwise(F.transform(
            s["counts"], lambda n, k: n + (k == enters).cast("int") - (k == leaves).cast("int")))
        return F.struct(counts.alias("counts"), total.alias("sum"),
                        F.when(i >= width - 1, F.least(s["low"], total)).otherwise(s["low"]).alias("low"))

    lowest = F.aggregate(F.sequence(F.lit(0), F.length(value) - 1), zero, step, lambda s: s["low"])
    return F.when(F.length(value) > 0, F.log2(width.cast("double")) - lowest / width).otherwise(F.lit(0.0))


def find_secrets(docs: DataFrame, out: str = "secrets", text: str = "text", window: int = 20,
                 mixed_bits: float = 3.6, hex_bits: float = 3.0) -> DataFrame:
    """``docs`` with an array column ``out`` of ``(start, kind, end)`` in code points, ordered by start, then kind.

    ``kind`` indexes ``KINDS``. Spans of kind ``entropy`` are added where no
    pattern's match covers the whole string, so a key of which a pattern knows only a part is found whole. A null text counts as empty and has no spans; a column named
    ``out`` is replaced; other columns pass through.
    """
    body, parts = "_secret_text", "_secret_parts"
    value = F.coalesce(F.col(text), F.lit(""))
    assigned = F.filter(F.arrays_zip(_spans(F.col(body), ASSIGN, 0).alias("span"), F.transform(
        F.regexp_extract_all(F.col(body), F.lit(ASSIGN), F.lit(1)), F.length).alias("size")), lambda x: x["size"] >= 12)
    known = docs.withColumn(body, value).withColumn(parts, F.struct(
        F.concat(F.transform(assigned, lambda x: x["span"]), _spans(F.col(body), ACCESS, 1),
                 _spans(F.col(body), HEX, 2)).alias("known"),
        _spans(F.col(body), CANDIDATE, 3).alias("long")))
    string = lambda x: F.substring(F.col(body), x["start"] + 1, x["end"] - x["start"])
    suspicious = lambda v: ~v.rlike(ALLOWED) & (window_entropy(v, window) >= F.when(
        v.rlike("^[0-9a-fA-F]+$"), F.lit(hex_bits)).otherwise(F.lit(mixed_bits)))
    covered = lambda x: F.exists(F.col(f"{parts}.known"), lambda k: (k["start"] <= x["start"]) & (x["end"] <= k["end"]))
    added = F.filter(F.col(f"{parts}.long"), lambda x: ~covered(x) & suspicious(string(x)))
    return known.withColumn(out, F.array_sort(F.concat(F.col(f"{parts}.known"), added))).drop(body, parts)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: Column, spans: Column, mask: str = "[REDACTED]") -> Column:
    """The text with every span replaced by ``mask``; overlapping spans share one. Null stays null."""
    done = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda s, x: F.struct(
            F.greatest(s["at"], x["end"]).alias("at"),
            F.when(x["start"] >= s["at"], F.concat(
                s["out"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit(mask)))
            .otherwise(s["out"]).alias("out")),
        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
