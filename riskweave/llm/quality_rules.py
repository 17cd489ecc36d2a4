"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every text gets length, symbol, stop-word and line measures; each row of
:data:`RULES` bounds one ratio of them.  The whole table becomes a single
Spark projection of built-in functions: no user functions, no shuffle.

Defined results for odd input: a null or empty text has no words, fails the
base rule and isn't kept; repeated rows are judged row by row; an empty table
gives an empty result; columns other than the id and the text are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.tables import SPACE, id_and_text, read_table, words_of

#: Common function words of English, French, German and Spanish, in lower case.
STOP_WORDS = (
    "a an and are as at be by for from in is it not of on or that the this to was with "
    "au avec dans de des du elle en est et il la le les ne par pas pour que qui se sur un une "
    "als auf das dem den der des die ein eine es für im ist mit nicht sich sie und von zu "
    "al como con del el en es la las lo los más no para por que se su un una y"
).split()

#: Words in a window whose repetition counts as repeated text.
WINDOW = 5
#: Base rule: fewest words, and largest share of words inside repeated windows.
MIN_WORDS, MAX_REPEATED = 10, 0.20


@dataclass(frozen=True)
class Rule:
    """Keep texts whose ``top / bottom`` lies in [low, high]; texts shorter than
    ``min_words`` words are too short to judge by this ratio and pass."""

    name: str
    top: str
    bottom: str
    low: float = float("-inf")
    high: float = float("inf")
    min_words: int = 0


RULES = (
    Rule("word_length", "word_chars", "n_words", low=2.0, high=14.0),
    Rule("symbols_per_word", "n_symbols", "n_words", high=0.10),
    Rule("stop_words_per_word", "n_stop_words", "n_words", low=0.02, min_words=50),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.50),
    Rule("exclamations_per_word", "n_exclamations", "n_words", high=0.30),
)


def _window_hashes() -> Column:
    """One hash per window of five words; the hash chains over whole words."""
    window = ", ".join(f"words[i + {k}]" for k in range(WINDOW))
    return F.expr(f"CASE WHEN size(words) >= {WINDOW} THEN transform(sequence(0, size(words) - "
                  f"{WINDOW}), i -> xxhash64({window})) ELSE array() END")


#: Windows with their positions in hash order; null where no window repeats.
_SORTED = ("CASE WHEN size(array_distinct(hashes)) < size(hashes) "
           "THEN array_sort(transform(hashes, (h, i) -> struct(h, i))) END")
#: Positions of windows that have an equal neighbour in hash order.
_REPEATED = ("array_sort(transform(filter(sequence(0, size(sorted) - 1), k -> "
             "(k > 0 AND sorted[greatest(k - 1, 0)].h = sorted[k].h) OR "
             "(k < size(sorted) - 1 AND sorted[least(k + 1, size(sorted) - 1)].h = sorted[k].h)), "
             "k -> sorted[k].i))")
#: Words covered by those windows, each counted once.
_COVERED = (f"coalesce(aggregate(repeated, struct(0L AS n, -{WINDOW} AS last), "
            f"(a, p) -> struct(a.n + least({WINDOW}, p - a.last) AS n, p AS last), a -> a.n), 0L)")


def measure(docs: DataFrame) -> DataFrame:
    """The counts that the rules compare, one row per input row."""
    df = id_and_text(docs)
    df = df.withColumn("words", words_of(F.col("text")))
    df = df.withColumn("hashes", _window_hashes())
    df = df.withColumn("sorted", F.expr(_SORTED))
    df = df.withColumn("repeated", F.expr(f"CASE WHEN sorted IS NOT NULL THEN {_REPEATED} END"))
    df = df.withColumn("lines", F.filter(F.split("text", "\n", -1),
                                         lambda line: line.rlike(SPACE.replace("[", "[^"))))
    is_stop = lambda w: w.isin(*sorted(set(STOP_WORDS)))
    return df.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(_COVERED).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.filter("words", is_stop)).cast("long").alias("n_stop_words"),
        F.regexp_count("text", F.lit("!")).cast("long").alias("n_exclamations"),
    )


def compile_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """Names of the broken rules, as one array expression over the measures."""
    def broken(rule: Rule) -> Column:
        ratio = F.col(rule.top) / F.greatest(F.col(rule.bottom), F.lit(1))
        out = (ratio < rule.low) | (ratio > rule.high)
        return F.when(out & (F.col("n_words") >= rule.min_words), F.lit(rule.name))
    return F.array_compact(F.array(*[broken(r) for r in rules]))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures, the base rule, the broken rules and the verdict of every text."""
    base = ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > int(100 * MAX_REPEATED) * F.col("n_words")))
    judged = measure(docs).withColumns({"base_failed": base, "broken_rules": compile_rules(rules)})
    kept = ~F.col("base_failed") & (F.size("broken_rules") == 0)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", kept.alias("kept"), "broken_rules",
                         "n_lines", "n_stop_words", "n_exclamations")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every whole text of ``documents`` by the threshold table."""
    return judge(read_table(spark, data_dir, "documents"))
