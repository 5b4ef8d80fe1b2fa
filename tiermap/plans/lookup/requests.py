"""Build the places service search request for each provider."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermap.config import DEFAULT_RULES, Rules
from tiermap.functions.text import default_if_empty, join_words, strip_whitespace


def search_text(name: Column, city: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Concatenate name, city and state. Inner whitespace is preserved, since responses are keyed by the exact text."""
    return strip_whitespace(
        join_words(name, default_if_empty(city, rules.default_city), F.lit(rules.state))
    )


def search_request(text: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Build the JSON body of a text search with a circular location bias around the home market."""
    location_bias = F.expr(f"""named_struct('circle', named_struct(
            'center', named_struct('latitude', {rules.center_lat}D, 'longitude', {rules.center_lon}D),
            'radius', {rules.search_radius_m}
        ))""")
    return F.to_json(
        F.struct(text.alias("textQuery"), location_bias.alias("locationBias"))
    )


def with_search_text(providers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the search text as a `text_query` column."""
    return providers.withColumn(
        "text_query", search_text(F.col("display_name"), F.col("city"), rules)
    )


def search_requests(providers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the search text and request body for every provider row, including rows without a name."""
    body = search_request(F.col("text_query"), rules).alias("request_body")
    return with_search_text(providers, rules).select("provider_id", "text_query", body)
