"""Card records put together again after a producer sent them line by line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.cards import card_document, parse_card
from vigil.functions.totals import SLICE, with_total_before

# A JSON text member; braces inside it do not count.
_JSON_TEXT = r'"(?:[^"\\]|\\.)*+"'


def reassemble_cards(lines: DataFrame, width: int = SLICE) -> DataFrame:
    """Rebuild cards from ``partition``, ``line`` (0, 1, 2, ... within it) and ``text``.

    A card is the shortest run of lines after the previous card that is one
    complete JSON object. JSON texts cannot hold a raw line feed, so every line
    tells on its own how many objects it opens and closes, and a card ends
    where as many are closed as were opened. Returns ``partition, first_line,
    line_count`` and ``card`` (see :func:`vigil.functions.cards.parse_card`).
    Lines after the last complete object belong to a card still being sent and
    give no row, and neither does a run that is no JSON object.
    """
    bare = F.regexp_replace("text", _JSON_TEXT, "")
    opened = F.regexp_count(bare, F.lit(r"\{")) - F.regexp_count(bare, F.lit(r"\}"))
    rows = with_total_before(lines.withColumn("opened", opened), "open_before", F.col("opened"), "partition", "line", width)
    rows = rows.withColumn("ends", (F.col("open_before") + F.col("opened") == 0).cast("int")).drop("opened", "open_before")
    rows = with_total_before(rows, "card_number", F.col("ends"), "partition", "line", width)
    # One row per partition; lines of a card without an end are never gathered.
    complete = rows.groupBy("partition").agg(F.sum("ends").alias("cards"))
    rows = rows.join(F.broadcast(complete), "partition").filter("card_number < cards")
    cards = rows.groupBy("partition", "card_number").agg(
        F.min("line").alias("first_line"), F.count(F.lit(1)).alias("line_count"),
        F.array_sort(F.collect_list(F.struct("line", "text"))).alias("parts"))
    whole = cards.withColumn("payload", F.array_join("parts.text", "\n"))
    return (whole.filter(card_document(F.col("payload")).isNotNull())
            .select("partition", "first_line", "line_count", parse_card(F.col("payload")).alias("card")))
