"""Template mining for log lines that no job parses yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    length,
    lit,
    percentile_approx,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
)

from staytrace.functions.markers import is_message
from staytrace.runtime import materialize
from staytrace.scale.joins import with_group_totals

# (pattern, replacement) pairs that mask the variable parts of a line, applied in order.
# Service names, service IDs and echo tokens are preserved because they distinguish formats.
_MASKING_RULES = (
    (r"[0-9]{4}[/-][0-9]{2}[/-][0-9]{2}[\sT][0-9:.]++", "{time}"),
    (r"\[PFX:[^\]\[<]*+\]?", "{prefix}"),
    (r'(?<! id)(?<!EchoToken)="[^"]*+"?', "=*"),
    (r"(?<!<name)>[^<>]++(?=<|\z)", ">{text}"),
    (r'(?<![\w"])(?<!<name>)(?=[A-Za-z_]*+[0-9])\w++', "{n}"),
    (r"(?<![\w.])\w++(?:\.\w++){2,}+", "{name}"),
    (r"[^\t\x20-\x7e]++", "{bytes}"),
    (r"\s++", " "),
)
_SERVICE_MARKER_PATTERN = r' id="\w*+"|<name>\w*+</name>|EchoToken="\w*+"'
RARE_WORD_FACTOR = 4


def _normalize_line(line: Column) -> Column:
    """Mask the variable values in a line and deduplicate its XML tags."""
    for pattern, replacement in _MASKING_RULES:
        line = regexp_replace(line, pattern, replacement)
    without_truncated_tag = regexp_replace(line, r"<[^<>]*+\z", "")
    return trim(array_join(array_distinct(split(without_truncated_tag, "(?=<)")), ""))


def _mask_rare_words(layouts: DataFrame) -> DataFrame:
    """Add a ``template`` column that masks words far below the layout's median word frequency.

    A format's constant words have similar frequencies, while its variable words are much rarer.
    """
    layouts = layouts.withColumn("id", unhex(sha2("layout", 256)))
    words = layouts.select("id", "lines", posexplode(split("layout", " ")))
    word_counts = with_group_totals(
        words.withColumnRenamed("col", "word"), ["word"], uses=F.sum("lines")
    )
    median_frequency = percentile_approx(
        when(~col("word").contains("{"), col("uses")), 0.5
    )
    words_by_layout = word_counts.groupBy("id").agg(
        median_frequency.alias("usual"),
        sort_array(collect_list(struct("pos", "word", "uses"))).alias("words"),
    )
    rare_threshold = col("usual") / RARE_WORD_FACTOR
    masked_words = transform(
        "words",
        lambda entry: when(entry.uses <= rare_threshold, "{word}").otherwise(
            entry.word
        ),
    )
    templates = words_by_layout.select(
        "id", array_join(masked_words, " ").alias("template")
    )
    return layouts.join(templates, "id").drop("id")


def log_template_discovery(lines: DataFrame) -> DataFrame:
    """Group non-message lines into templates to find new formats worth parsing.

    Lines with the same service, ID and echo token form one group regardless of their optional parts,
    and its ``template`` is the most frequent of its ``layouts``. Other lines are grouped by their
    constant words. Each group reports its line count and share, character count, delivery time range
    and the ``line_id`` of a representative line.
    """
    layouts = materialize(
        lines.filter(~is_message(col("line")))
        .groupBy(_normalize_line(col("line")).alias("layout"))
        .agg(
            count("*").alias("lines"),
            F.sum(length("line")).alias("characters"),
            F.min("delivered_at").alias("first"),
            F.max("delivered_at").alias("last"),
            F.min("line_id").alias("line_id"),
        )
        .withColumn(
            "service",
            array_join(
                regexp_extract_all("layout", lit(_SERVICE_MARKER_PATTERN), 0), ""
            ),
        )
    )
    is_plain = col("service") == ""
    most_frequent = F.max(struct("lines", "template", "line_id"))
    return (
        _mask_rare_words(layouts.filter(is_plain))
        .unionByName(layouts.filter(~is_plain).withColumn("template", col("layout")))
        .groupBy("service", when(is_plain, col("template")).alias("fixed_words"))
        .agg(
            most_frequent.template.alias("template"),
            F.sum("lines").alias("lines"),
            count("*").alias("layouts"),
            F.sum("characters").alias("characters"),
            F.min("first").alias("first_delivered"),
            F.max("last").alias("last_delivered"),
            most_frequent.line_id.alias("example_line_id"),
        )
        .drop("service", "fixed_words")
        .withColumn("share", col("lines") / layouts.agg(F.sum("lines")).scalar())
    )
