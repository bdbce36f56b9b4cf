"""Old chat messages retired: their daily counts stay, the rows that name authors go."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from adoptlens.config import DEFAULT_TRACKING, Tracking
from adoptlens.functions.time import epoch_instant
from adoptlens.plans import chat
from adoptlens.sinks.warehouse import Warehouse

#: Daily counts of retired messages, with the version of the live table they were taken from.
RETIRED = "retired_chat_counts"


def recorded_history(warehouse: Warehouse) -> DataFrame:
    """The rows that chat summaries add to the live counts: recorded history and retired messages.

    Counts taken from the current version of the live table are left out, since their
    messages are still in it.  So each message counts once, also between the two steps of
    a retirement and after one that was cut off there.
    """
    history = warehouse.read("chat_history")
    if not warehouse.exists(RETIRED):
        return history
    live = F.lit(warehouse.version("chat_messages"))
    return history.unionByName(warehouse.read(RETIRED).filter(~F.col("source").eqNullSafe(live)).drop("source"))


def retire_messages(warehouse: Warehouse, before_epoch: int, tracking: Tracking = DEFAULT_TRACKING) -> DataFrame:
    """Retire all messages from before an instant; returns the history afterwards.

    First the daily counts are stored, then the live table is replaced by the messages that
    stay, those without a time among them.  Messages of integration accounts and of deleted
    users are deleted uncounted, as no summary counts them.  A run that follows one cut off
    in between counts the same version of the live table anew, in place of what that run
    stored, so rows added meanwhile are counted too.  Without old messages nothing is written.

    The live table must be stored by the warehouse; one registered over given files is
    refused, since those are not the warehouse's to delete.
    """
    source = warehouse.version("chat_messages")
    if source is None:
        raise ValueError("chat_messages is not stored by the warehouse, so its rows cannot be deleted")
    messages = warehouse.read("chat_messages")
    old = F.coalesce(F.col("message_time") < epoch_instant(before_epoch), F.lit(False))
    retired = messages.filter(old)
    if not retired.isEmpty():
        counts = chat.daily_live(retired, tracking).withColumn("source", F.lit(source))
        if warehouse.exists(RETIRED):
            counts = warehouse.read(RETIRED).filter(F.col("source") != source).unionByName(counts)
        warehouse.replace(RETIRED, counts)
        warehouse.replace("chat_messages", messages.filter(~old))
    return recorded_history(warehouse)
