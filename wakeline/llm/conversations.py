"""Input schema for chat formatting and the prefix trie: conversations with one row per turn."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from wakeline.llm.tables import column, sanitise_text


@dataclass(frozen=True)
class TurnColumns:
    """Source column names for a turn's conversation ID and index (both integers), role and text."""

    conv_id: str = "conv_id"
    turn: str = "turn"
    role: str = "role"
    text: str = "text"

    def of(self, df: DataFrame) -> DataFrame:
        """Select these columns under their canonical names.

        Null roles and texts become empty strings, and rows with a null conversation ID are dropped.
        """
        turns = df.select(
            column(self.conv_id).cast("long").alias("conv_id"),
            column(self.turn).cast("long").alias("turn"),
            sanitise_text(self.role).alias("role"),
            sanitise_text(self.text).alias("text"),
        )
        return turns.where(isnotnull("conv_id"))
