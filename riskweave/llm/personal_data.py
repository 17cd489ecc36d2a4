"""Personal data: checked formats, and identifiers found by bootstrapping from them.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their format.  They are the seeds of a search for identifiers of other kinds:

1. Every seed, and every other word that mixes in digits and is long enough to
   name something, is an instance; the words before it and the way it begins
   are its lexical patterns.
2. Patterns and instances form a graph.  A pattern is as trustworthy as the
   share of its instances that are known; an instance is as likely as its best
   pattern.  A few rounds of joins spread the seeds' certainty.
3. Instances of patterns that enough known instances support are reported.

All of it is built-in functions.  The texts are scanned once; the graph and
everything after it work on a small stored table of instances.

Defined results for odd input: null and empty texts hold nothing; repeated rows
are searched row by row and count as one witness; an empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.tables import id_and_text, read_table, store

#: Base formats.  Look-behinds start a match only where a run of its characters
#: starts, and possessive repeats never step back, so long runs stay linear.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
#: A word with a digit; :data:`MIN_ID` characters or more make it an instance.
WORD_WITH_DIGIT = r"(?<![A-Za-z0-9_-])[A-Za-z_-]*+[0-9][A-Za-z0-9_-]*+"
MIN_ID = 8
#: Credentials that count as seeds too: cloud access keys, and values after these names.
ACCESS_KEY = r"\A(?:AKIA|ASIA)[0-9A-Z]{16}\z"
CREDENTIAL = r"(?i)(?:passw(?:or)?d|secret|token|api[_-]?key)\s*[=:]\s*[\"']?\z"

#: Characters before an instance in which its patterns are looked for.
REACH = 60
#: Rounds of scoring; least trust and known instances of a pattern that reports.
ROUNDS, MIN_TRUST, MIN_KNOWN = 3, 0.9, 5


#: Lists are built in pieces of so many items, since adding to a list copies it.
PIECE = 128


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _cut(items: Column) -> Column:
    """``items`` in pieces of :data:`PIECE`; one empty piece if there are none."""
    last = F.floor((F.greatest(F.size(items), F.lit(1)) - 1) / PIECE).cast("int")
    return F.transform(F.sequence(F.lit(0), last),
                       lambda i: F.slice(items, i * PIECE + 1, F.lit(PIECE)))


def _apart(words: Column, base: Column) -> Column:
    """The ``words`` (by start) that overlap no span of ``base``."""
    meets = lambda a, b: (a.start < b.end) & (b.start < a.end)

    def keep(piece: Column) -> Column:
        reach = F.struct(F.get(piece, F.lit(0)).start.alias("start"),
                         F.get(piece, F.size(piece) - 1).end.alias("end"))
        near = _let(reach, lambda r: F.filter(base, lambda b: meets(b, r)))
        return _let(near, lambda n: F.filter(piece, lambda w: ~F.exists(n, lambda b: meets(b, w))))

    return F.flatten(F.transform(_cut(words), keep))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Check digit test: from the right, every second digit counts double."""
    def value(place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int") * (2 - F.pmod(place, F.lit(2)))
        return F.when(digit > 9, digit - 9).otherwise(digit)
    places = F.sequence(F.lit(1), F.char_length(digits))
    return F.aggregate(places, F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _small_parts(match: Column) -> Column:
    part = lambda p: F.char_length(F.regexp_replace(p, r"\A0+", "")) <= 3
    return F.forall(F.split(match, r"\."), lambda p: F.when(part(p), p.cast("int") <= 255)
                    .otherwise(F.lit(False)))


def _is_card(match: Column) -> Column:
    size = F.char_length(_digits(match))
    return F.when(size.between(16, 19), _passes_luhn(_digits(match))).otherwise(F.lit(False))


def _spans(kind: str, pattern: str, valid, needs: str | None = None) -> Column:
    """Valid matches of ``pattern`` in ``text`` as kind, start and end in code points.

    The text between matches and the matches alternate, so their lengths add up
    to positions.  ``needs`` is a character without which nothing can match.
    """
    empty = "cast(array() AS array<struct<kind:string,start:int,end:int>>)"
    between = F.split("text", pattern, -1)
    matches = F.regexp_extract_all("text", F.lit(pattern), 0)

    def step(done: Column, piece: Column) -> Column:
        start = done.at + F.char_length(piece.gap)
        end = start + F.char_length(piece.match)
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"))
        spans = F.when(valid(piece.match), F.concat(done.spans, F.array(span)))
        return F.struct(end.alias("at"), spans.otherwise(done.spans).alias("spans"))

    pieces = F.zip_with(F.slice(between, F.lit(1), F.size(matches)), matches,
                        lambda b, m: F.struct(b.alias("gap"), m.alias("match")))
    size = lambda piece: F.char_length(piece.gap) + F.char_length(piece.match)

    def begin(done: Column, part: Column) -> Column:
        end = F.aggregate(part, done.at, lambda at, piece: at + size(piece))
        return F.struct(end.alias("at"), F.concat(done.starts, F.array(done.at)).alias("starts"))

    none = F.struct(F.lit(0).alias("at"), F.expr("cast(array() AS array<int>)").alias("starts"))
    spans_of = lambda part, start: F.aggregate(
        part, F.struct(start.alias("at"), F.expr(empty).alias("spans")), step).spans
    found = _let(_let(pieces, _cut), lambda parts: F.flatten(
        F.zip_with(parts, F.aggregate(parts, none, begin).starts, spans_of)))
    if needs is None:
        return found
    return F.when(F.contains("text", F.lit(needs)), found).otherwise(F.expr(empty))


def base_spans() -> Column:
    """All base spans of ``text``, by kind in the order of :data:`KINDS`, then start."""
    return F.concat(
        _spans("email", EMAIL, lambda m: F.lit(True), "@"),
        _spans("ip", IP, _small_parts, "."),
        _spans("card", CARD, _is_card),
        _spans("phone", PHONE, lambda m: F.char_length(_digits(m)).between(8, 15), "+"))


def _instance(span: Column) -> Column:
    """A span with its value, patterns, and whether it is known from the start."""
    left = F.substring(F.col("text"), F.greatest(span.start - REACH, F.lit(0)) + 1,
                       F.least(span.start, F.lit(REACH)))
    value = F.substring(F.col("text"), span.start + 1, span.end - span.start)

    def describe(near: Column) -> Column:
        before = _let(F.lower(F.regexp_replace(near.left, r"\s+", " ")), lambda context: F.array(
            *[F.regexp_extract(context, rf"(?:\A|\s)((?:\S+ ){{{k}}}\S+ ?)\z", 1) for k in (0, 1, 2)]))
        begins = F.when(near.value.rlike(r"\A[A-Za-z]{4}"), F.concat(
            F.lit("begins "), F.left(near.value, F.lit(4)), F.char_length(near.value)))
        patterns = F.filter(F.array_compact(F.concat(before, F.array(begins))),
                            lambda p: p.rlike(r"\p{L}{3}"))
        known = (span.kind != "id") | near.value.rlike(ACCESS_KEY) | near.left.rlike(CREDENTIAL)
        return F.struct(span.start.alias("start"), span.end.alias("end"), span.kind.alias("kind"),
                        near.value.alias("value"), F.array_distinct(patterns).alias("patterns"),
                        known.alias("known"))

    return _let(F.struct(left.alias("left"), value.alias("value")), describe)


def find_instances(docs: DataFrame) -> DataFrame:
    """Per row: base spans, and all instances with their patterns (one scan of the texts)."""
    long_word = lambda m: F.char_length(m) >= MIN_ID
    scanned = id_and_text(docs).withColumns(
        {"base": base_spans(), "words": _spans("id", WORD_WITH_DIGIT, long_word)})
    spans = F.concat("base", _apart(F.col("words"), F.col("base")))
    return (scanned.withColumn("spans", spans)
            .select("doc_id", F.xxhash64("text").alias("digest"), "base",
                    F.transform("spans", _instance).alias("instances"))
            .withColumn("row", F.monotonically_increasing_id()))


def trusted_patterns(instances: DataFrame) -> DataFrame:
    """Patterns that mostly mark known instances, by rounds of scoring over the graph."""
    graph = store(instances.select(F.explode("instances").alias("i"))
                  .select("i.value", "i.known", F.explode("i.patterns").alias("pattern"))
                  .groupBy("value", "pattern").agg(F.max("known").alias("known")), "pattern_graph")
    likely = graph.groupBy("value").agg(F.max("known").cast("double").alias("likely"))
    for _ in range(ROUNDS):
        patterns = graph.join(likely, "value").groupBy("pattern").agg(
            (F.sum("likely") / (F.count("*") + F.lit(0.5))).alias("trust"),
            F.count_if(F.col("likely") >= MIN_TRUST).alias("n_known"))
        patterns = store(patterns.where(F.col("n_known") >= MIN_KNOWN), "patterns")
        best = F.greatest(F.max(F.col("known").cast("double")), F.coalesce(F.max("trust"), F.lit(0.0)))
        likely = graph.join(patterns, "pattern", "left").groupBy("value").agg(best.alias("likely"))
    return patterns.where(F.col("trust") >= MIN_TRUST).select("pattern")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row: ``base`` spans, and ``found``: those that bootstrapping adds, kind ``id``.

    ``digest`` is the text's hash, which tells rows of one id apart.
    """
    instances = store(find_instances(docs), "instances")
    open_ = instances.select("row", F.explode("instances").alias("i")).where("i.kind = 'id'")
    marked = open_.select("row", "i.start", "i.end", F.explode("i.patterns").alias("pattern"))
    span = F.struct(F.lit("id").alias("kind"), "start", "end")
    hits = marked.join(trusted_patterns(instances), "pattern").select("row", span.alias("span"))
    known = open_.where("i.known").select("row", F.struct(F.lit("id").alias("kind"), "i.start",
                                                          "i.end").alias("span"))
    found = hits.unionByName(known).groupBy("row").agg(F.sort_array(F.collect_set("span"))
                                                       .alias("found"))
    return instances.join(found, "row", "left").select(
        "doc_id", "digest", "base", F.coalesce("found", F.expr("array()")).alias("found"))


def mask(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind.

    Of a span that overlaps an earlier one, the rest is replaced; spans inside others are skipped.
    """
    longest_first = F.array_sort(F.transform(spans, lambda s: F.struct(
        s.start.alias("start"), (-s.end).alias("before"), s.kind.alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(so_far: Column, s: Column) -> Column:
        kept = F.substring(text, so_far.at + 1, F.greatest(s.start - so_far.at, F.lit(0)))
        more = F.struct((-s.before).alias("at"), F.concat(so_far.done, kept, F.lit("<"), s.kind,
                                                    F.lit(">")).alias("done"))
        return F.when(-s.before > so_far.at, more).otherwise(so_far)

    return F.aggregate(longest_first, start, step, lambda end: F.concat(
        end.done, F.substring(text, end.at + 1, F.char_length(text))))


def mask_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` masked; n_chars, if present, follows.

    Spans are looked up by id and text, so only documents that hold any change.
    """
    found = find_personal_data(docs).where(F.size("base") + F.size("found") > 0)
    spans = found.select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"),
                         F.concat("base", "found").alias("_spans")).dropDuplicates(["_id", "_digest"])
    marked = docs.join(store(spans, "personal_data").hint("merge"), F.col("doc_id").eqNullSafe(F.col("_id"))
                       & (F.xxhash64("text") == F.col("_digest")), "left")
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(mask(F.col("text"), "_spans"))
    changed = marked.withColumn("text", text)
    if "n_chars" in docs.columns:
        size = F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.char_length("text"))
        changed = changed.withColumn("n_chars", size)
    return changed.select(docs.columns)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digests and spans of personal data in every whole text of ``documents``."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"),
                        listed(F.concat("base", "found")).alias("spans"))
