"""Detection of CSV files that contain multiline quoted fields.

A quote only opens a quoted field at the start of that field, so ``12" pipe`` is literal text.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockledger.schemas import InputRejectedError

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_FIELDS_THEN_OPEN = rf'(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'

# Match lines that end inside quotes, when starting outside and inside quotes respectively.
_OPENS_QUOTE = rf"\A\x{{FEFF}}?+{_FIELDS_THEN_OPEN}"
_QUOTE_STAYS_OPEN = rf'\A{_QUOTED_TEXT}(?:\z|",{_FIELDS_THEN_OPEN})'

# Inside a quoted field, an unescaped quote that does not end it must belong to a later record.
_TEXT_AFTER_CLOSING_QUOTE = rf'\A{_QUOTED_TEXT}"[^,]'


def find_multiline_files(lines: DataFrame) -> list[str]:
    """Return the files that cannot be split on newlines, given ``spark.read.text`` output.

    Raises ``InputRejectedError`` on an unclosed quote, which would consume subsequent records.
    """
    quote_lines = lines.selectExpr(
        "value",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
    ).filter(F.col("value").contains('"'))
    multiline_files_df = (
        quote_lines.filter(F.col("value").rlike(_OPENS_QUOTE)).select("file").distinct()
    )
    files = [row.file for row in multiline_files_df.collect()]
    if files and (
        unclosed := _find_unclosed_quotes(quote_lines.filter(F.col("file").isin(files)))
    ):
        raise InputRejectedError(
            len(unclosed), f"open a quote that never closes, in {', '.join(unclosed)}"
        )
    return files


def _find_unclosed_quotes(lines: DataFrame) -> list[str]:
    """Return the files with unclosed quotes, given their lines that contain a quote.

    Each line either resets the in-quotes state to a known value, preserves it or toggles it. The
    current state is therefore that of the last reset, inverted once per subsequent toggle.
    Partitioning by file is acceptable because a multiline file is read by a single task anyway.
    """
    file_window = Window.partitionBy("file").orderBy("block", "place")
    opens, stays_open = (
        F.col("value").rlike(pattern) for pattern in (_OPENS_QUOTE, _QUOTE_STAYS_OPEN)
    )
    reset_state = F.expr("IF(opens = stays_open, int(opens) + flips, NULL)")
    quote_states = (
        lines.select(
            "file",
            "block",
            F.monotonically_increasing_id().alias("place"),
            opens.alias("opens"),
            stays_open.alias("stays_open"),
            F.col("value").rlike(_TEXT_AFTER_CLOSING_QUOTE).alias("runs_on"),
        )
        .withColumn(
            "flips", F.expr("count_if(opens AND NOT stays_open)").over(file_window)
        )
        .withColumn("settled", F.last(reset_state, ignorenulls=True).over(file_window))
        .withColumn("ends_inside", F.expr("(coalesce(settled, 0) + flips) % 2 = 1"))
        .withColumn(
            "begins_inside", F.lag("ends_inside", default=False).over(file_window)
        )
        .withColumn("is_last", F.lead("place").over(file_window).isNull())
    )
    malformed = quote_states.filter(
        "begins_inside AND runs_on OR is_last AND ends_inside"
    )
    return sorted(row.file for row in malformed.select("file").distinct().collect())
