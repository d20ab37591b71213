"""Replacing personal data by surrogates (after Carrell et al. 2013), in built-ins only.

An entity gets the same surrogate wherever and however it is spelled. Different entities get
different ones, and no drawn surrogate is a real entity of the corpus. Documents without personal
data are never shuffled or stored, and a hot entity's mentions are spread over all tasks.
"""

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    inline,
    length,
    lit,
    lower,
    map_from_arrays,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from pricewright.llm import entities
from pricewright.llm.entities import GIVEN_NAMES, NamePools
from pricewright.llm.frames import AliasedFrame
from pricewright.llm.skew import salted_join
from pricewright.llm.surrogates import (
    draw_surrogate,
    build_given_name_mapping,
    hmac_sha256,
)
from pricewright.sources.workspace import Workspace

_MAX_ATTEMPTS = 64


def replace_personal_data(
    docs: DataFrame,
    secret: bytes,
    *,
    given_names: NamePools = GIVEN_NAMES,
    text_col: str = "text",
) -> DataFrame:
    """Rewrite the texts with surrogates, and add ``n_entities`` and their ``entity_kinds``.

    Finds e-mail and IPv4 addresses, phone, card, bank account and social security numbers, access
    tokens, and persons' names after a title or starting with one of ``given_names``. A listed given
    name becomes another of its gender and script. One that is not listed becomes a made-up name of
    the gender that most of its titles show. The kinds are listed in order, joined by commas.

    Every row stays; null, empty and clean texts are unchanged, and repeated rows come out alike.
    The result depends only on the corpus and ``secret``. The secret is part of the query plans,
    so keep event logs as private as the secret itself.
    """
    carried = AliasedFrame(docs)
    text = carried[text_col]
    found = entities.has_entity(text, given_names)
    with Workspace(docs.sparkSession, "pii") as work:
        affected = work.store(
            carried.table.filter(found).withColumns(
                {
                    "row": monotonically_increasing_id(),
                    "pattern": entities.mention_pattern(text, given_names),
                }
            )
        )
        each_mention = posexplode(regexp_extract_all(text, col("pattern"), 0))
        mentions = work.store(
            _parse_mentions(
                affected.select("row", each_mention.alias("place", "mention")),
                given_names,
            )
        )
        distinct = (
            mentions.select("entity")
            .distinct()
            .join(_infer_genders(affected, text), "entity", "left")
        )
        surrogates = assign_surrogates(distinct, secret, given_names, work)

        spelled = entities.restore_formatting(
            col("surrogate"), col("body"), col("entity.kind")
        )
        replacement = struct("place", concat("prefix", spelled).alias("text"))
        per_row = (
            salted_join(mentions, surrogates, "entity", "row", "inner")
            .groupBy("row")
            .agg(
                sort_array(collect_list(replacement))["text"].alias("replacements"),
                array_join(sort_array(collect_set("entity.kind")), ",").alias("kinds"),
            )
        )
        woven = zip_with(
            split(text, col("pattern")),
            "replacements",
            lambda a, b: concat_ws("", a, b),
        )
        outputs = {"rewritten": array_join(woven, ""), "n": size("replacements")}
        rewritten = work.keep(
            affected.join(per_row, "row")
            .withColumns(outputs)
            .drop(text)
            .drop("pattern", "replacements")
        )

    names = [text_col, "n_entities", "entity_kinds"]
    clean = carried.restore(
        carried.table.filter(~found), dict(zip(names, [text, lit(0), lit("")]))
    )
    return clean.union(
        carried.restore(
            rewritten, dict(zip(names, map(col, ["rewritten", "n", "kinds"])))
        )
    )


def _parse_mentions(mentions: DataFrame, given_names: NamePools) -> DataFrame:
    """Cut each mention into a ``prefix`` that stays and a ``body`` that spells an ``entity``."""
    mention, kind = col("mention"), col("kind")
    return (
        mentions.withColumn("kind", entities.classify_mention(mention, given_names))
        .withColumn("prefix", entities.extract_prefix(mention, kind))
        .withColumn("body", substr(mention, length("prefix") + 1))
        .withColumn(
            "entity",
            struct(kind, entities.canonicalize(col("body"), kind).alias("value")),
        )
        .drop("mention", "kind")
    )


def _infer_genders(docs: DataFrame, text: Column) -> DataFrame:
    """The ``gender`` of each ``entity`` that is a given name, by its titles in all texts. A tie gives none."""

    def votes_for(gender: str) -> Column:
        names = entities.extract_titled_given_names(text, gender)
        return transform(
            names,
            lambda name: struct(lower(name).alias("value"), lit(gender).alias("vote")),
        )

    lead = count_if(col("vote") == "female") - count_if(col("vote") == "male")
    votes = docs.select(inline(concat(votes_for("female"), votes_for("male"))))
    genders = votes.groupBy("value").agg(
        when(lead > 0, "female").when(lead < 0, "male").alias("gender")
    )
    return genders.select(
        struct(lit("name").alias("kind"), "value").alias("entity"), "gender"
    )


def assign_surrogates(
    distinct: DataFrame, secret: bytes, given_names: NamePools, work: Workspace
) -> DataFrame:
    """Give each distinct ``entity``, a struct of ``kind`` and ``value``, a ``surrogate`` of its own.

    ``gender`` is null except for some names. A draw is refused if it is a real entity, a known given
    name, or another entity's surrogate; of entities that draw the same, the smallest keeps it. The
    refused draw again.
    """
    kind = col("entity.kind")
    value = col("entity.value")
    attempt = col("attempt")
    successors = build_given_name_mapping(secret, given_names)
    names, renamed = (
        lit(list(part)).cast("array<string>")
        for part in (successors, successors.values())
    )
    distinct = work.store(distinct.withColumn("attempt", lit(0)))
    given = distinct.filter(kind == "given_name")
    assigned = [
        given.select(
            "entity", map_from_arrays(names, renamed)[value].alias("surrogate")
        )
    ]
    taken = distinct.select(value.alias("surrogate")).union(
        distinct.sparkSession.range(1).select(explode(names))
    )

    digest = hmac_sha256(secret, concat_ws(":", kind, attempt, value))
    surrogate = draw_surrogate(kind, value, col("gender"), col("digest"), attempt)
    is_first = row_number().over(Window.partitionBy("surrogate").orderBy("entity")) == 1
    pending = distinct.filter(kind != "given_name")
    for _ in range(_MAX_ATTEMPTS):
        drawn = pending.withColumn("digest", digest).select(
            "entity", "gender", attempt, surrogate.alias("surrogate")
        )
        claims = drawn.unionByName(taken, allowMissingColumns=True)
        judged = work.store(
            claims.withColumn("free", is_first).filter(col("entity").isNotNull())
        )
        assigned.append(judged.filter("free").select("entity", "surrogate"))
        taken = taken.union(assigned[-1].select("surrogate"))
        pending = judged.filter(~col("free")).select(
            "entity", "gender", (attempt + 1).alias("attempt")
        )
        if pending.isEmpty():
            return functools.reduce(DataFrame.union, assigned)
    raise RuntimeError(
        f"Some entities found no free surrogate in {_MAX_ATTEMPTS} attempts."
    )
