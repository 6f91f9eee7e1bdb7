"""Landed weather responses: one provider JSON document per segment point.

Responses are checked against the weather schema under the provider's own
spellings; one holding any key outside it, at any level, is quarantined with
reason 'unknown key', and a body that is no JSON object with 'not an object'.
The rest are renamed onto the schema
(``sea_level`` -> ``sea_level_pressure``, ``grnd_level`` ->
``ground_level_pressure``, ``1h`` / ``3h`` -> ``last_1h`` / ``last_3h``).
All of it is JSON functions evaluated in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The weather response as the provider spells it.
PROVIDER_DDL = (
    "coord STRUCT<lon: DOUBLE, lat: DOUBLE>, "
    "weather ARRAY<STRUCT<id: BIGINT, main: STRING, description: STRING, icon: STRING>>, "
    "base STRING, "
    "main STRUCT<temp: DOUBLE, feels_like: DOUBLE, temp_min: DOUBLE, temp_max: DOUBLE, "
    "pressure: BIGINT, humidity: BIGINT, sea_level: BIGINT, grnd_level: BIGINT>, "
    "visibility BIGINT, wind STRUCT<speed: DOUBLE, deg: BIGINT, gust: DOUBLE>, "
    "rain STRUCT<`1h`: DOUBLE, `3h`: DOUBLE>, snow STRUCT<`1h`: DOUBLE, `3h`: DOUBLE>, "
    "clouds STRUCT<`all`: BIGINT>, dt BIGINT, "
    "sys STRUCT<type: BIGINT, id: BIGINT, country: STRING, sunrise: BIGINT, sunset: BIGINT>, "
    "timezone BIGINT, id BIGINT, name STRING, cod BIGINT")

# Keys allowed at each level of a response, provider spellings.
TOP_KEYS = ["coord", "weather", "base", "main", "visibility", "wind", "rain", "snow", "clouds",
            "dt", "sys", "timezone", "id", "name", "cod"]
NESTED_KEYS = {
    "coord": ["lon", "lat"],
    "main": ["temp", "feels_like", "temp_min", "temp_max", "pressure", "humidity", "sea_level",
             "grnd_level"],
    "wind": ["speed", "deg", "gust"],
    "rain": ["1h", "3h"],
    "snow": ["1h", "3h"],
    "clouds": ["all"],
    "sys": ["type", "id", "country", "sunrise", "sunset"],
}
WEATHER_ENTRY_KEYS = ["id", "main", "description", "icon"]


def _keys(json_text: Column) -> Column:
    """Keys of a JSON object text; empty for null, a non-object or absent text."""
    return F.coalesce(F.json_object_keys(json_text), F.array().cast("array<string>"))


def _inner_keys(value: Column) -> Column:
    """Keys of all objects inside a parsed value, however deep."""
    return F.regexp_extract_all(F.schema_of_variant(value), F.lit("[<,] *(`[^`]+`|[^<>,: `]+):"), F.lit(1))


def _strange_keys(level: Column, allowed: list[str], prefix: str) -> Column:
    """Keys of an object outside ``allowed``, and all keys inside the allowed ones.

    ``level`` is an object whose allowed keys hold plain values.  A list is
    read as its elements; of any other value, all inner keys are strange.
    """
    known = F.array(*map(F.lit, allowed))

    def of_object(value: Column) -> Column:
        fields = F.try_variant_get(value, "$", "map<string,variant>")
        inside = F.flatten(F.transform(F.map_entries(fields), lambda e: F.when(
            F.array_contains(known, e["key"]), _inner_keys(e["value"])).otherwise(F.array(e["key"]))))
        return F.when(fields.isNull(), _inner_keys(value)).otherwise(inside)

    elements = F.coalesce(F.try_variant_get(level, "$", "array<variant>"), F.array(level))
    keys = F.flatten(F.transform(elements, lambda e: F.coalesce(of_object(e), F.array().cast("array<string>"))))
    return F.transform(keys, lambda k: F.concat(F.lit(prefix), F.replace(k, F.lit("`"), F.lit(""))))


def unknown_keys(top: Column) -> Column:
    """Sorted distinct keys of a response outside the schema, at every level.

    ``top`` maps the response's own keys to their parsed values.
    """
    plain = [k for k in TOP_KEYS if k not in NESTED_KEYS and k != "weather"]
    levels = [F.array_except(F.map_keys(top), F.array(*map(F.lit, TOP_KEYS))),
              F.flatten(F.transform(F.array(*(top[k] for k in plain)), lambda v: F.coalesce(
                  _inner_keys(v), F.array().cast("array<string>"))))]
    levels += [_strange_keys(top[name], allowed, f"{name}.")
               for name, allowed in [*NESTED_KEYS.items(), ("weather", WEATHER_ENTRY_KEYS)]]
    return F.array_sort(F.array_distinct(F.flatten(F.array(*levels))))


def read_weather_json(responses: DataFrame) -> DataFrame:
    """Each response parsed under the provider's field names, with its top-level keys."""
    p = F.from_json("body", PROVIDER_DDL)
    return responses.select(
        "response_id", "segment_id",
        p["name"].alias("name"), p["dt"].alias("dt"), p["visibility"].alias("visibility"),
        p["main"]["sea_level"].alias("sea_level"), p["main"]["grnd_level"].alias("grnd_level"),
        F.get(p["weather"], 0)["main"].alias("main_condition"),
        F.array_sort(_keys(F.col("body"))).alias("keys"))


def conformed_weather(parsed: Column) -> list[Column]:
    """Weather schema columns from a provider-parsed struct."""
    main = parsed["main"]

    def lasts(c: Column) -> Column:
        return F.when(c.isNotNull(), F.struct(c["1h"].alias("last_1h"),
                                              c["3h"].alias("last_3h")))

    return [
        parsed["coord"].alias("coord"), parsed["weather"].alias("weather"),
        parsed["base"].alias("base"),
        F.when(main.isNotNull(), F.struct(
            main["temp"].alias("temp"), main["feels_like"].alias("feels_like"),
            main["temp_min"].alias("temp_min"), main["temp_max"].alias("temp_max"),
            main["pressure"].alias("pressure"), main["humidity"].alias("humidity"),
            main["sea_level"].alias("sea_level_pressure"),
            main["grnd_level"].alias("ground_level_pressure"))).alias("main"),
        parsed["visibility"].alias("visibility"), parsed["wind"].alias("wind"),
        lasts(parsed["rain"]).alias("rain"), lasts(parsed["snow"]).alias("snow"),
        parsed["clouds"].alias("clouds"), parsed["dt"].alias("dt"), parsed["sys"].alias("sys"),
        parsed["timezone"].alias("timezone"), parsed["id"].alias("id"),
        parsed["name"].alias("name"), parsed["cod"].alias("cod")]


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, wherever the optimizer moves it."""
    return F.get(F.transform(F.array(value), use), 0)


def check_weather(responses: DataFrame) -> DataFrame:
    """Responses with ``unknown``, ``valid``, ``reason`` and the parsed body ``w``.

    A body that is no JSON object is invalid, with a reason of its own.
    """
    top = F.try_variant_get(F.try_parse_json("body"), "$", "map<string,variant>")
    check = _bound(top, lambda fields: _bound(unknown_keys(fields), lambda unknown: F.struct(
        unknown.alias("unknown"),
        F.when(fields.isNull(), "not an object").when(F.size(unknown) > 0, "unknown key").alias("reason"))))
    checked = responses.withColumns({"check": check, "w": F.from_json("body", PROVIDER_DDL)})
    return checked.withColumns({"unknown": F.col("check.unknown"), "reason": F.col("check.reason"),
                                "valid": F.col("check.reason").isNull()}).drop("check")


def conform_weather(responses: DataFrame) -> DataFrame:
    """Validity, reason and the renamed fields of each response."""
    c = check_weather(responses)
    ok = F.col("valid")
    w = F.col("w")
    return c.select(
        "response_id", "valid", "reason",
        F.when(ok, w["name"]).alias("name"), F.when(ok, w["dt"]).alias("dt"),
        F.when(ok, w["visibility"]).alias("visibility"),
        F.when(ok, w["main"]["sea_level"]).alias("sea_level_pressure"),
        F.when(ok, w["main"]["grnd_level"]).alias("ground_level_pressure"),
        F.when(ok, w["rain"]["1h"]).alias("rain_last_1h"))


def weather_archive_rows(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(archive rows with envelope, quarantined responses with reason)."""
    c = check_weather(responses)
    good = c.where(F.col("valid")).select(
        *conformed_weather(F.col("w")),
        F.lit("weather-archive").alias("subscription_name"),
        F.concat(F.lit("weather-"), F.col("response_id").cast("string")).alias("message_id"),
        F.unix_micros("requested_at").alias("publish_time"),
        F.lit(None).cast("string").alias("attributes"))
    bad = c.where(~F.col("valid")).select("response_id", "segment_id", "requested_at", "body",
                                          "reason", F.col("unknown").alias("unknown_keys"))
    return good, bad
