"""Finding and masking secrets, in built-in functions only.

Each rule's pattern yields a Boolean query on trigrams. The trigram index answers it, and the pattern is
then run on the candidates alone. A rule without a mandatory trigram is run on every text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    concat,
    decode,
    encode,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from gustline.errors import require
from gustline.llm.frames import TEXT, attach, unused_column_name, stored, replace_text
from gustline.llm.spans import find_gaps, let, merged, prefix_sums
from gustline.llm.trigram_index import (
    doc_bit_mask,
    doc_block_id,
    build_index,
    search_index,
)
from gustline.llm.trigram_query import MATCH_ALL, build_trigram_query, collect_trigrams

_MATCHES_SCHEMA = "array<struct<start: int, rule: int, end: int>>"

# In UTF-32, where every code point has four bytes. It keeps the decoder from eating a U+FEFF of the text.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret. The pattern is a Java regular expression that matches no empty string.

    The secret is the pattern's `group`, which must end where the match ends. Matches are leftmost and don't
    overlap; one whose secret is shorter than `min_length` uses up its text but isn't reported. The reported
    span is the secret's or, with `whole_match`, also covers what leads up to it.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Values assigned to telling names, cloud access key ids, and long hexadecimal numbers.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Publicly documented formats of keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,31}-----)?",
    ),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("github_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule(
        "bearer", r"(?i)authorization:\x20*bearer\x20+([\w.~+/-]{16,}=*)", group=1
    ),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]+)(?=@)", group=1),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
    name: str = "secrets",
) -> DataFrame:
    """Add to every row the array of its secrets: `kind`, `start` and exclusive `end` in code points.

    They are ordered by start, then by rule; secrets of different rules may overlap. A null or empty text has
    none. Every row gets its own text's secrets, also if its id is null or repeated. `index` is a stored
    `build_index(docs)`; without it, the rules' trigrams are indexed first.
    """
    require(rules, "a scan needs at least one rule")
    queries = {
        rule: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    if index is None:
        index = build_index(
            docs, only=set().union(*map(collect_trigrams, queries.values()))
        )
    block = unused_column_name(docs.withColumn(name, lit(None)))
    marked = attach(
        docs,
        stored(search_index(index, list(queries.values()))),
        {"block": doc_block_id()},
        block,
    )

    def verified(number: int, rule: SecretRule) -> Column:
        has_match = col(TEXT).rlike(rule.pattern)
        if rule in queries:
            candidates = col(block)["candidates"][list(queries).index(rule)]
            has_match = when(candidates.bitwiseAND(doc_bit_mask()) != 0, has_match)
        return when(has_match, _find_match_spans(number, rule)).otherwise(
            array().cast(_MATCHES_SCHEMA)
        )

    kinds = lit([rule.kind for rule in rules])
    secrets = transform(
        sort_array(concat(*(verified(*numbered) for numbered in enumerate(rules)))),
        lambda hit: struct(
            kinds[hit["rule"]].alias("kind"),
            hit["start"].alias("start"),
            hit["end"].alias("end"),
        ),
    )
    return marked.withColumn(name, secrets).drop(block)


def mask_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """The documents with each run of secrets replaced by the mask. Other texts, null included, stay as they are."""
    secrets = unused_column_name(docs)

    def masked(wide: Column) -> Column:
        def kept(gap: Column) -> Column:
            part = substring(
                wide, 4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"])
            )
            return decode(concat(lit(_BYTE_ORDER_MARK), part), "UTF-32")

        return array_join(
            transform(
                let(merged(col(secrets)), lambda runs: find_gaps(runs, F.length(TEXT))),
                kept,
            ),
            mask,
        )

    text = when(size(secrets) > 0, let(encode(TEXT, "UTF-32"), masked)).otherwise(
        col(TEXT)
    )
    return replace_text(find_secrets(docs, rules, name=secrets), text).drop(secrets)


def _find_match_spans(number: int, rule: SecretRule) -> Column:
    """The spans of a rule in a text that has a match. A match ends after all matches and gaps up to it."""

    def lengths(strings: Column) -> Column:
        return transform(strings, lambda string: F.length(string))

    def extracted(group: int) -> Column:
        return lengths(regexp_extract_all(TEXT, lit(rule.pattern), group))

    steps = array_compact(
        zip_with(
            lengths(split(TEXT, rule.pattern)), extracted(0), lambda gap, hit: gap + hit
        )
    )
    found = zip_with(
        prefix_sums(steps),
        extracted(0 if rule.whole_match else rule.group),
        lambda end, length: struct(
            (end - length).alias("start"), lit(number).alias("rule"), end.alias("end")
        ),
    )
    return array_compact(
        zip_with(
            found,
            extracted(rule.group),
            lambda hit, length: when(length >= rule.min_length, hit),
        )
    )
