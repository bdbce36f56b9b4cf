"""Column expressions shared by the models."""

from adoptlens.functions.time import (
    utc_day, utc_month, epoch_instant, day_number, days_between, run_instant,
)
from adoptlens.functions.payload import json_integer_field, is_json_object_text
from adoptlens.functions.names import entity_url, normal_name

__all__ = [
    "utc_day", "utc_month", "epoch_instant", "day_number", "days_between", "run_instant",
    "json_integer_field", "is_json_object_text", "entity_url", "normal_name",
]
