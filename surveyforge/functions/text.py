"""Answer text, time and naming functions used by the survey loads and marts."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that an upload uses for "no answer": exact, case-sensitive matches become null.
NULL_TOKENS = (
    "", "N/A", "NA", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "#N/A", "#N/A N/A", "#NA", "<NA>", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# The seven-point agreement scale, in score order (1 to 7).
LIKERT_SCALE = (
    "Strongly disagree", "Disagree", "Somewhat disagree", "Neither agree nor disagree",
    "Somewhat agree", "Agree", "Strongly agree",
)

# Marker that turns an attribute or emotion answer into an explicit "not selected".
DECLINE_MARKER = "NO TO"

# Response times are written like 2024-05-01T10:00:00Z, sometimes without zero padding.
_RESPONSE_TIME = r"^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:[0-5]?\dZ\z"


def null_if_token(c: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Null for null or any exact null-like token, otherwise the text unchanged."""
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def likert_score(answer: Column, scale: Sequence[str] = LIKERT_SCALE) -> Column:
    """1..7 for an exact, case-sensitive scale label, null for anything else."""
    return F.nullif(F.array_position(F.array(*[F.lit(s) for s in scale]), answer), F.lit(0)).cast("int")


def selected_flag(answer: Column, marker: str = DECLINE_MARKER) -> Column:
    """0 when the answer contains the decline marker (case-sensitive), else 1."""
    return F.when(answer.contains(marker), F.lit(0)).otherwise(F.lit(1)).cast("int")


def parse_response_time(text: Column) -> Column:
    """Parse ``y-M-d'T'H:m:s'Z'`` text to a zoneless timestamp; null if unreadable.

    Built from the numeric fields so the result never depends on the session
    time zone (no daylight-saving gaps) and invalid calendar times give null.
    """
    fields = F.split(text, "[-T:Z]")
    parts = [F.get(fields, i).cast("int") for i in range(6)]
    return F.when(text.rlike(_RESPONSE_TIME), F.try_make_timestamp_ntz(*parts))


def format_run_time(ts: Column) -> Column:
    """Run time as ISO seconds, e.g. 2024-06-30T00:00:00."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")


def age_days(ts: Column, as_of: Column) -> Column:
    """Day field of ``ts - as_of``: negative for the past, truncated toward zero."""
    return F.extract(F.lit("DAY"), ts - as_of).cast("int")


def epoch_seconds_to_utc(seconds: Column) -> Column:
    """Epoch seconds (text or number) as a zoneless UTC wall time."""
    return F.timestamp_add("SECOND", seconds.cast("long"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def slug(label: str) -> str:
    """Column-name form of a label: lower-case ASCII, runs of other characters as ``_``."""
    text = unicodedata.normalize("NFKD", label)
    text = "".join(ch for ch in text if not unicodedata.combining(ch)).lower()
    text = re.sub(r"[^a-z0-9]+", "_", text).strip("_")
    return text or "col"


def column_names(labels: Iterable[str], suffix: str = "", taken: Iterable[str] = ()) -> list[str]:
    """Unique column names for labels given in their final order.

    Each label gets ``slug(label + suffix)``; a name already used (by an earlier
    label or by ``taken``) gets ``_2``, ``_3`` ... in label order.
    """
    used = set(taken)
    names = []
    for label in labels:
        base = slug(label + suffix)
        name, n = base, 1
        while name in used:
            n += 1
            name = f"{base}_{n}"
        used.add(name)
        names.append(name)
    return names


def ntz_literal(value) -> Column:
    """A zoneless timestamp literal from a ``datetime`` (no session or host time zone involved)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
