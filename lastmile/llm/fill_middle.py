"""Fill-in-the-middle training texts.

A text is cut into a prefix, a middle and a suffix at two random word borders, and
the parts are put in another order behind marks, so that a model learns to write the
middle from what surrounds it.  All of it is one regular expression for each row: its
quantifiers hold the row's own numbers of words, and it captures the three parts in one match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# A word with the white space before it, or white space at the end.  Possessive, as is
# every quantifier below: a match never goes back, so its cost and stack stay flat for any length.
UNIT = r"(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)"


def random_number(doc_id: Column, seed: int, place: int) -> Column:
    """A number below 2 ** 32 that follows from the seed, the id and ``place`` (from 0)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """``doc_id, n, form, output`` for each row: its number of units, the order of its parts, and the new text.

    ``percent`` of the texts are cut.  Of these ``suffix_first_percent`` get the form ``spm``
    (suffix, prefix, middle), the others ``psm``.  The form is ``plain`` and the text
    stays as it is when it is empty, null (counts as empty) or holds one of the marks.
    Cuts follow from the id alone: repeated ids are cut by the same numbers, and a null id counts as "".
    """
    number = [random_number(F.col("doc_id"), seed, place) for place in range(4)]
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("n", F.regexp_count("text", F.lit(UNIT)).cast("long")).withColumn(
        "form", F.when((F.col("text") == "") | marked | (number[2] % 100 >= percent), "plain")
        .when(number[3] % 100 < suffix_first_percent, "spm").otherwise("psm"))
    cuts = [number[0] % (F.col("n") + 1), number[1] % (F.col("n") + 1)]
    rows = rows.withColumn("first", F.least(*cuts)).withColumn("second", F.greatest(*cuts))
    pattern = F.concat(F.lit(rf"(?s)\A({UNIT}{{"), "first", F.lit(rf"}}+)({UNIT}{{"), F.col("second") - F.col("first"),
                       F.lit(r"}+)(.*+)\z"))
    order = F.when(F.col("form") == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    return rows.select("doc_id", "n", "form", output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    def joined(marks: tuple[str, str, str], order: str) -> Column:
        first, second, third = marks
        return F.regexp_replace(output, F.lit(rf"(?s)\A{first}(.*?){second}(.*?){third}(.*+)\z"), F.lit(order))

    return (F.when(form == "plain", output).when(form == "spm", joined((SUFFIX, PREFIX, MIDDLE), "$2$3$1"))
            .otherwise(joined((PREFIX, SUFFIX, MIDDLE), "$1$3$2")))


def part_lengths(output: Column, form: Column) -> tuple[Column, Column]:
    """Code points in the prefix and in the middle; null for plain texts."""
    prefix_end = F.when(form == "spm", F.instr(output, MIDDLE)).when(form == "psm", F.instr(output, SUFFIX))
    prefix = prefix_end - F.instr(output, PREFIX) - len(PREFIX)
    middle = F.when(form != "plain", F.char_length(output) - F.instr(output, MIDDLE) + 1 - len(MIDDLE))
    return prefix.cast("long"), middle.cast("long")
