"""Personal data: base patterns, and identifiers learned from the words around known ones.

Four patterns (email, ip, card, phone) give the base spans.  They are seeds, and so are values
that look like secrets: the words before a known identifier form a pattern, a pattern that mostly precedes known
identifiers is trusted, and what else it precedes becomes known in turn.  The scoring
runs on a graph of distinct patterns and values, which is small next to the texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.storage import data_table, stored

#: Kinds in their order; ``learned`` spans come from context alone.
KINDS = ("email", "ip", "card", "phone", "learned")

# A possessive last group ends where a greedy one does, without a stack frame for each
# repetition, and a look-behind skips starts that can only fail, so long runs take linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
IP = r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"
CARD = r"(?<![0-9])[0-9](?:[ -]?[0-9]){11,}+"  # shorter runs would be dropped anyway
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: What may turn out to be an identifier: a word of letters, digits and hyphens with a digit in it.
CANDIDATE = r"(?<![A-Za-z0-9-])(?=[A-Za-z-]{0,40}[0-9])[A-Za-z0-9-]{6,64}(?![A-Za-z0-9-])"
#: Candidates shaped like keys and tokens; they count as known, but are reported only after a trusted pattern.
SECRET = r"^(?=.*[0-9])(?=.*[A-Za-z])(?:[0-9A-Fa-f]{32,}|(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9]{20,})$"
#: What precedes a value: a name it is assigned to, or else two words.
CONTEXT = r"""(?:^|[^\w-])([\w-]+\s*[=:]\s*["']?)$|(?:^|\s)(\S+\s+\S+)\s*$"""

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

#: Passes over the pattern graph.
ROUNDS = 3
#: A pattern is trusted if at least so many distinct known values follow it ...
MIN_KNOWN = 3
#: ... and they are at least this share of all distinct values that do.
MIN_CONFIDENCE = 0.6

_SPAN = "array<struct<start:int,kind:int,end:int,value:string,before:string>>"
#: Matches are gathered in parts of so many, as adding one copies those before it.
_PART = 256


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is computed once, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def find_spans(text: Column, pattern: str, kind: int, holds=None) -> Column:
    """Leftmost matches that don't overlap, with code-point positions (end exclusive) and the text before each.

    The pieces between matches come from ``split``, so positions are running sums of lengths.
    """
    found = F.arrays_zip(F.split(text, pattern, -1).alias("piece"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    none = F.array().cast(_SPAN)
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + F.length(x["piece"])
        end = begin + F.coalesce(F.length(x["value"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["value"].alias("value"), F.substring(x["piece"], -60, 60).alias("before"))
        valid = x["value"].isNotNull() & (holds(x["value"]) if holds else F.lit(True))
        return F.struct(end.alias("at"), F.when(valid, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    def parts(found: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(found), F.lit(1)), F.lit(_PART))
        return F.transform(firsts, lambda i: F.aggregate(F.slice(found, i, _PART), start, step))

    def joined(parts: Column) -> Column:
        ends = F.aggregate(parts, F.array(F.lit(0)), lambda done, part: F.concat(done, F.array(F.element_at(done, -1) + part["at"])))
        return F.flatten(F.zip_with(parts, F.slice(ends, 1, F.size(parts)), moved))

    def moved(part: Column, by: Column) -> Column:
        places = {"start": lambda s: s["start"] + by, "end": lambda s: s["end"] + by}
        return F.transform(part["spans"], lambda s: F.struct(*(places.get(c, lambda s, c=c: s[c])(s).alias(c) for c in ("start", "kind", "end", "value", "before"))))

    return _once(_once(found, parts), joined)


def _between(text: Column, low: int, high: int) -> Column:
    return F.length(_digits(text)).between(low, high)


def base_spans(text: Column) -> list[Column]:
    """One array of valid spans for each base kind; a pattern runs only over texts that can match it."""
    none = F.array().cast(_SPAN)
    rules = (
        (text.contains("@"), EMAIL, None),
        (text.rlike(r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]"), IP, lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        (text.rlike(r"[0-9](?:[ -]?[0-9]){11}"), CARD, lambda v: _between(v, 12, 19) & F.call_function("luhn_check", _digits(v))),
        (text.rlike(r"\+[0-9]"), PHONE, lambda v: _between(v, 9, 15)),
    )
    return [F.when(may, find_spans(text, pattern, kind, holds)).otherwise(none) for kind, (may, pattern, holds) in enumerate(rules)]


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def trusted_values(mentions: DataFrame, rounds: int = ROUNDS, min_known: int = MIN_KNOWN, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``value, seed``: what trusted patterns precede, from ``mentions`` (``pattern, value, seed``).

    Each pass scores patterns by the share of known values among the distinct values
    they precede, then adds all values of trusted patterns to the known ones.
    """
    graph = stored(mentions.where("pattern != ''").groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "pattern-graph")
    seeds = stored(graph.groupBy("value").agg(F.max("seed").alias("known")).where("known").select("value"), "seed-values")
    known = seeds
    for _ in range(rounds):
        marked = graph.join(known.withColumn("known", F.lit(1)), "value", "left")
        scores = marked.groupBy("pattern").agg(F.count("known").alias("n_known"), F.count("*").alias("n"))
        trusted = scores.where((F.col("n_known") >= min_known) & (F.col("n_known") >= min_confidence * F.col("n"))).select("pattern")
        followed = stored(graph.join(trusted, "pattern", "left_semi").select("value").distinct(), "trusted-values")
        known = seeds.union(followed).distinct()
    return followed.join(seeds.withColumn("seed", F.lit(True)), "value", "left").select("value", F.coalesce("seed", F.lit(False)).alias("seed"))


def learn_values(mentions: DataFrame, rounds: int = ROUNDS, min_known: int = MIN_KNOWN, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Values that are known by trusted patterns alone."""
    return trusted_values(mentions, rounds, min_known, min_confidence).where("NOT seed").select("value")


def find_personal_data(docs: DataFrame, rounds: int = ROUNDS, min_known: int = MIN_KNOWN, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Personal data in every whole ``text``.

    Returns one row per row of ``docs``: ``doc_id``, the counts ``n_email, n_ip, n_card,
    n_phone``, ``base_sha256`` over the base spans and ``spans`` with all spans, both as
    ``kind:start:end`` by start, then kind, comma-joined.  A null text counts as empty.
    Learned spans that overlap a base span are left out.  Rows equal in ``doc_id`` and
    text have equal results.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", F.xxhash64("doc_id", text).alias("row"), text.alias("text"))
    found = found.select("doc_id", "row", *(c.alias(k) for c, k in zip(base_spans(F.col("text")), KINDS)), _candidates(F.col("text")).alias("more"))
    found = found.select("doc_id", "row", *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS[:4]), F.sort_array(F.concat(*KINDS[:4])).alias("base"), "more")
    clear = F.filter("more", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    found = stored(found.withColumn("more", F.when(F.size("more") > 0, clear).otherwise(F.col("more"))), "personal-data")

    def mentions(column: str, seed: Column) -> DataFrame:
        rows = found.where(F.size(column) > 0).select("row", F.explode(column).alias("s"))
        words = F.concat(*(F.regexp_extract(F.lower("s.before"), CONTEXT, i) for i in (1, 2)))
        return rows.select("row", "s", F.regexp_replace(words, r"\s+", " ").alias("pattern"), F.lower("s.value").alias("value"), seed.alias("seed"))

    unknown = mentions("more", F.col("s.value").rlike(SECRET))
    learned = trusted_values(mentions("base", F.lit(True)).union(unknown), rounds, min_known, min_confidence)
    extra = unknown.join(learned, "value", "left_semi").groupBy("row").agg(F.collect_set("s").alias("learned"))
    every = F.when(F.col("learned").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", "learned")))
    return found.join(extra, "row", "left").select("doc_id", *(f"n_{k}" for k in KINDS[:4]), F.sha2(_joined(F.col("base")), 256).alias("base_sha256"), _joined(every).alias("spans"))


def _candidates(text: Column) -> Column:
    enough = lambda v: F.length(_digits(v)) >= 5
    return F.when(text.rlike("[0-9]"), find_spans(text, CANDIDATE, 4, enough)).otherwise(F.array().cast(_SPAN))


def personal_data(spark, data_dir: str) -> DataFrame:
    """Personal-data spans of every document."""
    return find_personal_data(data_table(spark, data_dir, "documents"))
