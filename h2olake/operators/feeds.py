"""The three inspection feeds: their columns, cleaning rules and enrichment joins.

COM links communes to distribution networks, PLV lists sampling events and
RESULT lists measurements. Cleaning always runs in the same order: column
rules, then placeholder nulling (samples and measurements only), then a
whole-row distinct. Enrichment then left-joins samples to every link of their
network, and measurements to every enriched row of their sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from h2olake.functions.text import (
    clock_time,
    decimal_comma,
    digits_to_int,
    null_if_placeholder,
    pad_code,
    parse_date,
    trim_text,
    upper_label,
)
from h2olake.operators.skew import spread_join
from h2olake.operators.tables import apply_rules, distinct_rows, nullify_placeholders

LINK_COLUMNS = ["inseecommune", "nomcommune", "quartier", "cdreseau", "nomreseau", "debutalim"]

SAMPLE_COLUMNS = [
    "cddept",
    "cdreseau",
    "inseecommuneprinc",
    "nomcommuneprinc",
    "cdreseauamont",
    "nomreseauamont",
    "pourcentdebit",
    "referenceprel",
    "dateprel",
    "heureprel",
    "conclusionprel",
    "ugelib",
    "distrlib",
    "moalib",
    "plvconformitebacterio",
    "plvconformitechimique",
]

RESULT_COLUMNS = [
    "cddept",
    "referenceprel",
    "cdparametresiseeaux",
    "cdparametre",
    "libmajparametre",
    "libminparametre",
    "libwebparametre",
    "qualitparam",
    "insituana",
    "rqana",
    "cdunitereferencesiseeaux",
    "cdunitereference",
    "limitequal",
    "refqual",
    "valtraduite",
    "casparam",
    "referenceanl",
]

# Column added by the landing step: the file a row came from. Not a feed column.
SOURCE_FILE = "source_file"

# Link columns a sample gains from its network, in output order.
LINK_ENRICHMENT = ["inseecommune", "nomcommune", "quartier", "nomreseau", "debutalim"]
NETWORK_KEY = ["cdreseau"]
SAMPLE_KEY = ["cddept", "referenceprel"]

LINK_RULES = {
    "inseecommune": lambda c: pad_code(c, 5),
    "nomcommune": upper_label,
    "quartier": null_if_placeholder,
    "cdreseau": lambda c: pad_code(c, 9),
    "nomreseau": upper_label,
    "debutalim": parse_date,
}

SAMPLE_RULES = {
    "cddept": lambda c: pad_code(c, 3),
    "cdreseau": lambda c: pad_code(c, 9),
    "inseecommuneprinc": lambda c: pad_code(c, 5),
    "nomcommuneprinc": upper_label,
    "cdreseauamont": lambda c: pad_code(c, 9),
    "nomreseauamont": upper_label,
    "pourcentdebit": digits_to_int,
    "referenceprel": trim_text,
    "dateprel": parse_date,
    "heureprel": clock_time,
    "conclusionprel": trim_text,
    "ugelib": trim_text,
    "distrlib": trim_text,
    "moalib": trim_text,
}

RESULT_RULES = {
    "cddept": lambda c: pad_code(c, 3),
    "referenceprel": trim_text,
    "cdparametresiseeaux": trim_text,
    "cdparametre": trim_text,
    "libmajparametre": trim_text,
    "libminparametre": trim_text,
    "libwebparametre": trim_text,
    "qualitparam": upper_label,
    "insituana": trim_text,
    "rqana": trim_text,
    "cdunitereferencesiseeaux": trim_text,
    "cdunitereference": trim_text,
    "limitequal": decimal_comma,
    "refqual": decimal_comma,
    "valtraduite": decimal_comma,
    "casparam": trim_text,
    "referenceanl": trim_text,
}


def feed_rows(df: DataFrame) -> DataFrame:
    """The feed columns of a landed table, without the file name."""
    return df.drop(SOURCE_FILE) if SOURCE_FILE in df.columns else df


def cleaned_columns(feed: DataFrame, rules: dict, columns: Sequence[str]) -> DataFrame:
    """Some columns of the sample or measurement feed, cleaned; repeated rows stay.

    For reports that repeated rows can't change: only these columns are read.
    """
    return nullify_placeholders(apply_rules(feed.select(*columns), rules))


def clean_links(links: DataFrame) -> DataFrame:
    """Cleaned, distinct commune–network links.

    Only ``quartier`` is checked for placeholders, so ``'null'`` in a name stays
    as the text ``'NULL'`` and an empty code pads to zeros.
    """
    return distinct_rows(apply_rules(feed_rows(links), LINK_RULES))


def clean_samples(samples: DataFrame) -> DataFrame:
    """Cleaned, distinct sampling events.

    The conformity flags are not normalised. Placeholder nulling runs after the
    rules, so a padded ``'-'`` (``'0000-'``) and an upper-cased ``'NULL'`` stay.
    """
    return distinct_rows(nullify_placeholders(apply_rules(feed_rows(samples), SAMPLE_RULES)))


def clean_results(results: DataFrame) -> DataFrame:
    """Cleaned, distinct measurements with numeric value, limit and reference."""
    return distinct_rows(nullify_placeholders(apply_rules(feed_rows(results), RESULT_RULES)))


def _check_no_shared_columns(left: DataFrame, right: DataFrame, keys: list[str]) -> None:
    shared = (set(left.columns) & set(right.columns)) - set(keys)
    if shared:
        raise ValueError(f"columns present on both sides of the join besides its keys: {sorted(shared)}")


def enrich_samples(samples: DataFrame, links: DataFrame) -> DataFrame:
    """Each cleaned sample joined to every link of its network (left outer join).

    A network with n links repeats each of its samples n times; a sample whose
    network has no link, or no network, is kept once with empty link columns.
    """
    right = links.select(*NETWORK_KEY, *LINK_ENRICHMENT)
    _check_no_shared_columns(samples, right, NETWORK_KEY)
    joined = spread_join(samples, right, NETWORK_KEY)
    return joined.select(*samples.columns, *LINK_ENRICHMENT)


def enrich_results(results: DataFrame, enriched_samples: DataFrame) -> DataFrame:
    """Each cleaned measurement joined to every enriched row of its sample.

    The sample is identified by department and reference together. Measurements
    without a sample are kept once, with the sample columns NULL.
    """
    sample_cols = [c for c in enriched_samples.columns if c not in SAMPLE_KEY]
    _check_no_shared_columns(results, enriched_samples, SAMPLE_KEY)
    joined = spread_join(results, enriched_samples, SAMPLE_KEY)
    return joined.select(*results.columns, *sample_cols)
