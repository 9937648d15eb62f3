"""Fuzzy matching of condition names that differ only by formatting or a typo.

Names with the same `spelling_key` are always grouped. A spelling is also treated as a typo of
another if they differ by one edit within a long word, the other is far more frequent, and no study
repeats it in a title, which would suggest it is intentional. Numbers, short words and first
letters are never corrected: Stage II is not Stage III, and Hepatitis B is not Hepatitis C.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_xor,
    bool_or,
    coalesce,
    col,
    concat_ws,
    contains,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    lead,
    length,
    lit,
    lower,
    md5,
    posexplode,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from studylake.functions.text import spelling_key
from studylake.operators.lists import distinct_values
from studylake.operators.skew import salted_join
from studylake.sources.scratch import materialize
from studylake.staging.fields import with_fields

# The correct spelling must appear in at least this many times as many studies as its typo.
TYPO_RATIO = 3
# Typing a specific wrong letter is about this many times less likely than a deletion or
# transposition, so substitutions and insertions require a proportionally higher frequency ratio.
_SUBSTITUTION_ODDS = 10
_MIN_WORD_LETTERS = 5
# Matches words long enough for typo correction, excluding Roman numerals.
_CORRECTABLE_WORD = rf"\A(?![ivx]+\z)\p{{L}}{{{_MIN_WORD_LETTERS - 1},}}\z"


def condition_name_groups(
    raw_df: DataFrame, typo_ratio: float = TYPO_RATIO
) -> DataFrame:
    """Map each distinct condition name to a group labeled with the group's most frequent name.

    `match_kind` is `canonical` for that name, `format` for one with the same spelling key, and
    `typo` otherwise. Both counts are of distinct payload keys, so `group_trial_count` is the count
    a ranking would show if every study used the canonical name.
    """
    titles = lower(concat_ws("\n", "brief_title", "official_title"))
    study_conditions = materialize(
        with_fields(
            raw_df, "payload_key", "conditions", "brief_title", "official_title"
        )
        .withColumn("titles", titles)
        .withColumn("condition_name", explode(distinct_values("conditions")))
        .groupBy("condition_name", "payload_key")
        .agg(bool_or(contains("titles", lower("condition_name"))).alias("in_title")),
        "listings",
    )
    names = materialize(
        study_conditions.groupBy("condition_name")
        .agg(
            count("payload_key").alias("trial_count"),
            bool_or("in_title").alias("in_title"),
        )
        .withColumn("spelling", spelling_key(col("condition_name"))),
        "names",
    )
    most_frequent_name = F.min(struct(-col("trial_count"), "condition_name"))[
        "condition_name"
    ]
    spellings = names.groupBy("spelling").agg(
        unhex(md5("spelling")).alias("spelling_id"),
        most_frequent_name.alias("label"),
        F.sum("trial_count").alias("uses"),
        bool_or("in_title").alias("deliberate"),
    )
    groups = spellings.join(
        _find_corrections(spellings, typo_ratio), "spelling_id", "left"
    )
    match_kind = (
        when(col("correction").isNotNull(), "typo")
        .when(col("label") == col("condition_name"), "canonical")
        .otherwise("format")
    )
    members = materialize(
        names.join(groups, "spelling").select(
            "condition_name",
            coalesce("correction", "label").alias("group_name"),
            match_kind.alias("match_kind"),
            "trial_count",
        ),
        "members",
    )
    group_counts = (
        salted_join(study_conditions, members, ["condition_name"], ["payload_key"])
        .groupBy("group_name")
        .agg(count_distinct("payload_key").alias("group_trial_count"))
    )
    return members.join(group_counts, "group_name").select(
        *members.columns, "group_trial_count"
    )


def _find_corrections(spellings: DataFrame, typo_ratio: float) -> DataFrame:
    """Return the `spelling_id` of each typo, with the correct spelling's label as `correction`.

    Spellings that share an edit pattern are one edit apart, so the alphabet size bounds each
    window partition. Each spelling is compared only with the most frequent one in its partition.
    """
    best_match = F.max(struct("uses", "spelling_id", "letters")).over(
        Window.partitionBy("pattern")
    )
    is_deletion = col("letters") < col("leader.letters")
    min_ratio = typo_ratio * when(is_deletion | col("is_swap"), 1).otherwise(
        _SUBSTITUTION_ODDS
    )
    typos = materialize(
        _single_edit_hashes(spellings)
        .withColumn("leader", best_match)
        .filter(~col("deliberate") & (col("leader.spelling_id") != col("spelling_id")))
        .filter(col("leader.uses") >= min_ratio * greatest("uses", lit(1)))
        .groupBy("spelling_id")
        .agg(F.max("leader")["spelling_id"].alias("intended")),
        "typos",
    )
    # Do not chain corrections: a typo of a typo would be two edits from the canonical name.
    non_typos = spellings.join(typos, "spelling_id", "left_anti").select(
        "spelling_id", "label"
    )
    return typos.join(non_typos.toDF("intended", "correction"), "intended").drop(
        "intended"
    )


def _single_edit_hashes(spellings: DataFrame) -> DataFrame:
    """Generate hashes that match across one substitution, insertion, deletion or transposition.

    Each pattern hashes the edit, the prefix letters by offset from the start of the word, the
    suffix letters by offset from the end, and the other words. These use cumulative XORs, so the
    cost is linear in the length of the name, regardless of word length.
    """
    base_columns = ("spelling_id", "uses", "deliberate", "letters")
    words = split("spelling", " ")
    word_hashes = transform(words, lambda word, index: xxhash64(word, index))
    name_hash = aggregate(
        word_hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    # Use a separate generator so that these values are computed once per word, not per letter.
    word_features = struct(
        col("all_words").bitwiseXOR(xxhash64("word", "index")).alias("context"),
        length("word").alias("word_letters"),
    )
    exploded_letters = (
        spellings.withColumns({"all_words": name_hash, "letters": length("spelling")})
        .select(*base_columns, "all_words", posexplode(words).alias("index", "word"))
        .filter(col("word").rlike(_CORRECTABLE_WORD))
        .select(*base_columns, "index", "word", inline(array(word_features)))
        .select("*", posexplode(split("word", "")).alias("place", "letter"))
    )
    word_window = Window.partitionBy("spelling_id", "index")
    prefix_window = word_window.orderBy("place")
    prefix_len = col("place") + 1
    word_len = col("word_letters")
    reverse_hash = bit_xor(xxhash64("letter", word_len - prefix_len))
    hashed = exploded_letters.withColumns(
        {
            "head": bit_xor(xxhash64("letter", "place")).over(prefix_window),
            "tail": reverse_hash.over(word_window).bitwiseXOR(
                reverse_hash.over(prefix_window)
            ),
            "pair": array(*(lead("letter", i).over(prefix_window) for i in (1, 2))),
        }
    )

    def hash_edit(replaced_len: int, replacement: Column) -> Column:
        suffix_hash = col("tail")
        for i in range(replaced_len):
            suffix_hash = suffix_hash.bitwiseXOR(
                xxhash64(col("pair")[i], word_len - prefix_len - (i + 1))
            )
        edited_len = word_len - replaced_len + size(replacement)
        is_valid = (prefix_len + replaced_len <= word_len) & (
            edited_len >= _MIN_WORD_LETTERS
        )
        return when(
            is_valid, xxhash64("context", "index", "head", replacement, suffix_hash)
        )

    wildcard = lit(["*"])
    sorted_pair = sort_array("pair")
    edit_patterns = stack(
        lit(3),
        *(hash_edit(0, wildcard), lit(False)),
        *(hash_edit(1, wildcard), lit(False)),
        *(hash_edit(2, sorted_pair), lit(True)),
    )
    return hashed.select(
        *base_columns, edit_patterns.alias("pattern", "is_swap")
    ).dropna()
