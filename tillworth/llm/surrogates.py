"""Replacing personal data by keyed surrogates that look like it, with built-in expressions only.

A mention is reduced to its identity, so that differences of case or spacing do not matter. Each distinct
identity in the corpus draws surrogates from a keyed hash until it has one that is neither a real value nor
another's surrogate. That surrogate is then laid out as each mention was.

Only texts with a clue to a mention are stored, searched and shuffled to meet their replacements. The others
pass straight from the scan to the result.
"""

import hashlib
import hmac
import string
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    create_map,
    element_at,
    explode,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    lower,
    lpad,
    min_by,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    repeat,
    reverse,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tillworth.llm.columns import (
    stashed_column_name,
    with_columns_evaluated_once,
    indices,
    join_rows,
    let,
    restore_columns,
    restore_columns_with_text,
    row_key,
    stash_columns,
    total,
    sanitized_text,
)
from tillworth.llm.entities import (
    ALL_GIVEN_NAMES,
    GENDERED_SUFFIX_PATTERN,
    GENERIC_STREET_PART,
    GIVEN_NAMES,
    ENTITY_TYPES,
    classify_mention,
    may_have_mentions,
    mention_pattern,
    extract_name_words,
)
from tillworth.operators.joins import attach_by_key
from tillworth.runtime import materialize

DRAWS_PER_PASS = 4
# An identity that finds its format used up after so many passes gets one more character in each further pass.
FORMAT_PRESERVING_PASSES = 4
# A character is replaced from the alphabet of the first class that it belongs to: digits, then the vowels
# and the consonants of each script. Letters of other scripts become Latin.
ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-æè-ïò-öù-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфх",
    "[αεηιουωάέήίόύώ]": "αεηιο",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": "ابتجحدرسعفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטילמנסעקרשת",
    r"\p{IsHan}": "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林",
    r"\p{L}": "bcdfghjklmnprstvwz",
}
BASE64_ALPHABET = f"{string.ascii_letters}{string.digits}+/"
GROUPED_ENTITY_TYPES = [name for name, kind in ENTITY_TYPES.items() if kind.grouped]
VERBATIM_ENTITY_TYPES = [name for name, kind in ENTITY_TYPES.items() if kind.verbatim]


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _drop_prefix(text: Column, skipped: Column | int) -> Column:
    return substring(text, lit(skipped) + 1, length(text))


def _match_case(original: Column, character: Column) -> Column:
    return when(original != lower(original), upper(character)).otherwise(character)


def _lookup(table: dict[str, str], key: Column) -> Column:
    return try_element_at(
        create_map(*(lit(text) for entry in table.items() for text in entry)), key
    )


def _build_given_name_mapping(key: bytes) -> dict[str, str]:
    """Each listed name's successor in a keyed order of those of its script and gender, which is one to one."""
    successors = {}
    for names in GIVEN_NAMES.values():
        ordered = sorted(
            names.lower().split(),
            key=lambda name: hmac.digest(key, name.encode(), "sha256"),
        )
        successors |= dict(pairwise([*ordered, ordered[0]]))
    return successors


def _scramble_characters(identity: Column, seed: Column, hexadecimal: Column) -> Column:
    """Each letter and digit replaced by one of the same class and case."""

    def replace(character: Column, place: Column) -> Column:
        folded = lower(character)
        alphabet = when(hexadecimal & folded.rlike("[a-f]"), "abcdef")
        for members, letters in ALPHABETS.items():
            alphabet = alphabet.when(folded.rlike(members), letters)
        drawn = let(
            alphabet,
            lambda own: substring(own, pmod(xxhash64(seed, place), length(own)) + 1, 1),
        )
        return coalesce(_match_case(character, drawn), character)

    return array_join(transform(_split_characters(identity), replace), "")


def _ipv4_surrogate(identity: Column, seed: Column) -> Column:
    """An IPv4 address whose octets have as many digits as before."""

    def replace(octet: Column, place: Column) -> Column:
        least, beyond = (
            element_at(lit(limits), length(octet))
            for limits in ([0, 10, 100], [10, 100, 256])
        )
        return (least + pmod(xxhash64(seed, place), beyond - least)).cast("string")

    return array_join(transform(split(identity, r"\."), replace), ".")


def _street_surrogate(identity: Column, scrambled: Column) -> Column:
    """A street address with another name and number, but the same word for the street."""

    def keep_generic(original: Column, fresh: Column) -> Column:
        generic = regexp_extract(original, GENERIC_STREET_PART, 0)
        return concat(left(fresh, length(fresh) - length(generic)), generic)

    words = zip_with(split(identity, " "), split(scrambled, " "), keep_generic)
    return regexp_replace(array_join(words, " "), r"(?<!\d)0", "1")


def _private_key_surrogate(identity: Column, seed: Column) -> Column:
    """Base64 in the same lines. Even the case and class of its characters would give away part of a key."""

    def replace(character: Column, place: Column) -> Column:
        drawn = substring(
            lit(BASE64_ALPHABET),
            pmod(xxhash64(seed, place), len(BASE64_ALPHABET)) + 1,
            1,
        )
        return when(lit(BASE64_ALPHABET).contains(character), drawn).otherwise(
            character
        )

    return array_join(
        transform(regexp_extract_all(identity, lit(r"(?s)\\?."), 0), replace), ""
    )


def _luhn_sum(number: Column) -> Column:
    def worth(digit: Column, place: Column) -> Column:
        return (
            when(place % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return total(transform(_split_characters(reverse(number)), worth))


def _card_surrogate(identity: Column, scrambled: Column) -> Column:
    """A number with the same first digit, which passes the Luhn check exactly if the original does."""
    body = concat(
        substring(identity, 1, 1), substring(scrambled, 2, length(scrambled) - 2)
    )
    return concat(
        body,
        pmod(_luhn_sum(identity) - _luhn_sum(concat(body, lit("0"))), 10).cast(
            "string"
        ),
    )


def _iban_surrogate(identity: Column, scrambled: Column) -> Column:
    """An account in the same country, with valid check digits."""

    def append(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    country = substring(identity, 1, 2)
    account = _drop_prefix(scrambled, 4)
    remainder = aggregate(
        _split_characters(concat(account, country, lit("00"))), lit(0), append
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_candidates(pending: DataFrame, key: bytes, number: int) -> DataFrame:
    """The `candidate` of each `attempt` that the identities make in the pass of this number."""
    kind, identity, seed, scrambled = map(
        col, ("kind", "identity", "seed", "scrambled")
    )
    attempts = explode(
        sequence(lit(number * DRAWS_PER_PASS), lit((number + 1) * DRAWS_PER_PASS - 1))
    )
    inner = sha2(
        concat_ws(":", lit(key.hex()), kind, col("attempt").cast("string"), identity),
        256,
    )
    # Identities are short but costly to draw for, so their number of bytes says too little about the work.
    dealt = pending.repartition(
        pending.sparkSession.sparkContext.defaultParallelism, "identity"
    )
    draws = with_columns_evaluated_once(
        dealt.select("kind", "identity", attempts.alias("attempt")),
        seed=sha2(concat(lit(key.hex()), inner), 256),
        hexadecimal=kind.isin("secret", "ipv6", "mac")
        & identity.rlike(r"^[\p{XDigit}:-]+$"),
    )
    last = regexp_extract(identity, r"([\p{L}\p{N}])[^\p{L}\p{N}]*$", 1)
    padding = repeat(last, max(number + 1 - FORMAT_PRESERVING_PASSES, 0))
    draws = with_columns_evaluated_once(
        draws,
        scrambled=_scramble_characters(
            concat(identity, padding), seed, col("hexadecimal")
        ),
    )
    candidate = (
        when(
            kind == "ipv4",
            concat(
                _ipv4_surrogate(identity, seed),
                _drop_prefix(scrambled, length(identity)),
            ),
        )
        .when(kind == "card", _card_surrogate(identity, scrambled))
        .when(kind == "iban", _iban_surrogate(identity, scrambled))
        .when(kind == "street", _street_surrogate(identity, scrambled))
        .when(
            kind == "private_key",
            _private_key_surrogate(concat(identity, padding), seed),
        )
        .otherwise(scrambled)
    )
    like_other_name = col("candidate").rlike(
        f"(?iu){GENDERED_SUFFIX_PATTERN}|^(?:{'|'.join(ALL_GIVEN_NAMES)})$"
    )
    draws = with_columns_evaluated_once(draws, candidate=candidate).filter(
        (kind != "surname") | ~like_other_name
    )
    return draws.select("kind", "candidate", "attempt", "identity")


def assign_surrogates(identities: DataFrame, key: bytes) -> DataFrame:
    """A distinct `surrogate` for each distinct `kind` and `identity`.

    A candidate goes to its earliest claim. Real values and settled surrogates claim first, so they are
    never given out. Given names need no check, since they are permuted among themselves, and an identity
    without letters or digits has nothing to hide.
    """
    given = when(
        col("kind") == "given", _lookup(_build_given_name_mapping(key), col("identity"))
    )
    at_once = given.when(~col("identity").rlike(r"[\p{L}\p{N}]"), col("identity"))
    table = materialize(
        identities.select("kind", "identity")
        .distinct()
        .withColumn("surrogate", at_once)
    )
    for number in count():
        pending = table.filter("surrogate IS NULL")
        if pending.isEmpty():
            return table
        taken = table.selectExpr(
            "kind",
            "explode(array_compact(array(identity, surrogate)))",
            "-1",
            "identity",
        )
        claims = _generate_candidates(pending, key, number).union(taken)
        winners = claims.groupBy("kind", "candidate").agg(
            F.min(struct("attempt", "identity")).alias("claim")
        )
        won = (
            winners.filter("claim.attempt >= 0")
            .groupBy("kind", col("claim.identity").alias("identity"))
            .agg(min_by("candidate", "claim.attempt").alias("won"))
        )
        settled = table.join(won, ["kind", "identity"], "left")
        table = materialize(
            settled.selectExpr("kind", "identity", "nvl(surrogate, won) AS surrogate")
        )


def _extract_mentions(rows: DataFrame) -> DataFrame:
    """Each mention in order, cut into the `start` and `end` that stay and the `core` with its `identity`."""
    matches = regexp_extract_all(
        "text", mention_pattern(extract_name_words(col("text"))), 0
    )
    mentions = rows.select("row", posexplode(matches).alias("number", "mention"))
    kind = col("kind")
    mention = col("mention")
    core = col("core")
    starts = {name: own.kept_start for name, own in ENTITY_TYPES.items()}
    ends = {name: own.kept_end for name, own in ENTITY_TYPES.items()} | {
        "surname": GENDERED_SUFFIX_PATTERN
    }
    start, end = (
        coalesce(regexp_substr(mention, _lookup(kept, kind)), lit(""))
        for kept in (starts, ends)
    )
    mentions = with_columns_evaluated_once(
        with_columns_evaluated_once(mentions, kind=classify_mention(mention)),
        start=start,
        end=end,
    )
    identity = when(
        kind.isin(GROUPED_ENTITY_TYPES), regexp_replace(core, "[^0-9A-Z]", "")
    )
    return (
        mentions.withColumn(
            "core",
            _drop_prefix(
                left(mention, length(mention) - length("end")), length("start")
            ),
        )
        .withColumn(
            "identity",
            identity.when(kind.isin(VERBATIM_ENTITY_TYPES), core).otherwise(
                lower(core)
            ),
        )
        .drop("mention")
    )


def _format_replacement() -> Column:
    """A mention's replacement: its surrogate in the mention's own case, spacing and punctuation."""
    grouped = col("kind").isin(GROUPED_ENTITY_TYPES)

    def lay_out(original: Column, fresh: Column) -> Column:
        # An item of `original` is one character that counts, after any that do not.
        def put(place: Column) -> Column:
            own = coalesce(get(original, place), lit(""))
            return concat(left(own, length(own) - 1), _match_case(own, fresh[place]))

        return array_join(transform(indices(size(fresh)), put), "")

    original = when(grouped, regexp_extract_all("core", lit("[^0-9A-Z]*[0-9A-Z]"), 0))
    original, fresh = original.otherwise(
        _split_characters(col("core"))
    ), _split_characters(col("surrogate"))
    core = let(original, lambda old: let(fresh, lambda new: lay_out(old, new)))
    return concat(
        "start",
        when(col("kind").isin(VERBATIM_ENTITY_TYPES), col("surrogate")).otherwise(core),
        "end",
    )


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """Every row with surrogates in its `text`, the number `n_replaced` and the sorted `replaced_kinds`.

    It finds street, e-mail, IP and MAC addresses, phone, card, account and social security numbers, credentials,
    private keys and names; once a text has named someone, their bare given name or surname counts too. Surrogates
    keep the format, script and gender. Across the corpus, equal values get equal surrogates and distinct ones distinct.
    Whoever has `secret`, or the query plan with its hash, can test guesses at the originals.

    A null text stays null, repeated rows change alike, and input columns named like the results are replaced.
    An empty text stays empty, a long one is searched whole, and no rows give no rows.
    """
    if not secret:
        raise ValueError("surrogates need a secret")
    rows = stash_columns(
        docs, row=row_key(), text=sanitized_text(), null_text=isnull("text")
    ).drop(stashed_column_name(docs, "text"))
    is_suspect = may_have_mentions(col("text"))
    suspects = materialize(rows.filter(is_suspect))
    others = rows.filter(~is_suspect)
    mentions = materialize(_extract_mentions(suspects))
    surrogates = assign_surrogates(mentions, hashlib.sha256(secret.encode()).digest())
    changes = (
        attach_by_key(mentions, surrogates, ["kind", "identity"])
        .select(
            "row",
            struct("number", "kind", _format_replacement().alias("replacement")).alias(
                "change"
            ),
        )
        .groupBy("row")
        .agg(sort_array(collect_set("change")).alias("changes"))
    )
    between = split("text", mention_pattern(extract_name_words(col("text"))))
    rewritten = array_join(
        zip_with(
            between, "changes.replacement", lambda gap, new: concat_ws("", gap, new)
        ),
        "",
    )
    return restore_columns(
        join_rows(suspects, materialize(changes), "left").unionByName(
            others, allowMissingColumns=True
        ),
        docs,
        text=when(isnotnull("changes"), rewritten).when(~col("null_text"), col("text")),
        n_replaced=coalesce(array_size("changes"), lit(0)).cast("long"),
        replaced_kinds=coalesce(
            sort_array(array_distinct("changes.kind")), array().cast("array<string>")
        ),
    )


def pseudonymise(docs: DataFrame, secret: str) -> DataFrame:
    """The rows with the text of `replace_personal_data` and no further columns."""
    rows = stash_columns(docs, doc_id=col("doc_id"), text=col("text"))
    return restore_columns_with_text(replace_personal_data(rows, secret), docs)
