"""Stage tags: ``<payload>!! <stage>`` appended once per tagging stage."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAG_SEPARATOR = "!! "

# The run of tags that ends a value: each is '!! ' and a name without spaces or '!'.
_TAG_RUN_RE = r"((?:!! [^ !]+)+)$"


def payload_text(word: Column) -> Column:
    """A payload as text; a missing payload is the text ``null``, as string concatenation would give."""
    return F.coalesce(word, F.lit("null"))


def tagged(word: Column, stage: str) -> Column:
    """``word`` with ``!! <stage>`` appended; the payload is kept byte for byte."""
    return F.concat(payload_text(word), F.lit(TAG_SEPARATOR + stage))


def tag_suffix(stages: list[str]) -> str:
    """The text a chain of stages appends, e.g. ``!! exclaim2!! exclaim3``."""
    return "".join(TAG_SEPARATOR + s for s in stages)


def tag_run(value: Column) -> Column:
    """The longest run of tags ending ``value`` ('' when none)."""
    return F.regexp_extract(value, _TAG_RUN_RE, 1)


def strip_tags(value: Column) -> Column:
    """The payload before the trailing run of tags."""
    run = tag_run(value)
    return F.when(value.isNotNull(), F.substring(value, F.lit(1), F.length(value) - F.length(run)))


def tag_list(value: Column) -> Column:
    """The tag names of the trailing run, in order; empty when there is none."""
    run = tag_run(value)
    parts = F.split(run, TAG_SEPARATOR)
    return F.when(value.isNull(), F.lit(None)).when(
        run == F.lit(""), F.array().cast("array<string>")
    ).otherwise(F.slice(parts, 2, F.size(parts) - 1))
