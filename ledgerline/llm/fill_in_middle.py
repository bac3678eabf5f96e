"""Documents rewritten so that a language model learns to fill in a missing middle.

A text is a row of units: words of A-Z and a-z, and single other characters. ``regexp_count``
gives their number, a hash of the document's id picks two places among them, and one match of a
pattern made for the row cuts the text there. The pattern counts units with possessive groups, so
that it runs once over the text and never goes back, however long the text is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import table

UNIT = "[A-Za-z]++|[^A-Za-z]"
PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
SEED = 1
# Of a hundred documents, how many stay plain and how many of the others show the suffix first.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20


def _draws(seed: int, id_column: str) -> list[Column]:
    """Four random numbers of a document, always the same for its id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * n + 1, 8), 16, 10).cast("long") for n in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = SEED, plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every document.

    Form ``psm`` writes prefix, suffix and middle, ``spm`` suffix, prefix and middle, each after its
    mark. Form ``plain`` leaves the text as it is: for a share of all documents, for empty texts and
    for those that hold a mark. A null text is empty. Repeated rows give equal results, rows without
    an id are cut alike, and other columns are ignored.
    """
    first, second, share, order = _draws(seed, id_column)
    text = F.col("text")
    units = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                        *[h.alias(f"h{n}") for n, h in enumerate((first, second, share, order), 1)])
    units = units.withColumn("n", F.regexp_count(text, F.lit(UNIT)).cast("long"))
    plain = (text == "") | (F.col("h3") % 100 >= 100 - plain_percent)
    for mark in MARKS:
        plain = plain | text.contains(mark)
    cuts = [F.col(h) % (F.col("n") + 1) for h in ("h1", "h2")]
    cut = units.select("doc_id", "text", "n", F.least(*cuts).alias("a"), F.greatest(*cuts).alias("b"),
                       F.when(plain, "plain").when(F.col("h4") % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"))
    pattern = F.format_string(rf"(?s)\A((?:{UNIT}){{%d}}+)((?:{UNIT}){{%d}}+)(.*+)\z", "a", F.col("b") - F.col("a"))
    written = (F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"))
    made = cut.select("doc_id", "n", "form", F.char_length("text").alias("size"),
                      F.when(F.col("form") == "plain", text).otherwise(F.regexp_replace(text, pattern, written)).alias("output"))
    middle = F.col("size") + 9 - F.instr("output", MIDDLE) - 2
    prefix = F.when(F.col("form") == "psm", F.instr("output", SUFFIX) - 4).otherwise(F.instr("output", MIDDLE) - F.instr("output", PREFIX) - 3)
    cut_only = lambda c: F.when(F.col("form") != "plain", c).cast("long")
    return made.select("doc_id", "n", "form", cut_only(prefix).alias("prefix_chars"), cut_only(middle).alias("middle_chars"), "output")


def restored(output: str = "output", form: str = "form") -> Column:
    """The text from which ``fill_in_middle`` made an output."""
    def back(first: str, second: str, order: str) -> Column:
        return F.regexp_replace(output, rf"(?s)\A{first}(.*?){second}(.*?){MIDDLE}(.*+)\z", order)

    return (F.when(F.col(form) == "psm", back(PREFIX, SUFFIX, "$1$3$2"))
            .when(F.col(form) == "spm", back(SUFFIX, PREFIX, "$2$3$1")).otherwise(F.col(output)))


def documents_with_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every document of the corpus is cut, with checksums of the output and of the text rebuilt from it."""
    made = fill_in_middle(table(spark, base_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(), 256).alias("restored_sha256"))
