"""Sentence-level licence detection using only native Spark expressions.

Each sentence containing a licence keyword is normalised and tagged with the identifiers of all known
patterns it matches. Negated or merely mentioned licences are not counted. Ordered rules are then matched
against the document's identifier sequence, so a sentence's meaning depends on its context:
"All rights reserved" counts as a licence on its own, but not at the start of a BSD notice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from spinney.llm.documents import let, text_or_empty, expand_struct
from spinney.llm.licence_catalogue import (
    NAME_CONNECTOR_PATTERN,
    CONTRAST_PATTERN,
    GRANT_PATTERN,
    KEYWORD_PATTERN,
    LICENCE_KINDS,
    NAME_PATTERNS,
    NEGATION_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    WHOLE_WORK_PATTERN,
    LicenceRule,
)

UNKNOWN, DENIAL = "UNKNOWN", "DENIAL"
_PROSE_MARKER = "-"

# Notices are line-wrapped, so a line break ends a sentence only before a blank line or a list item.
_SENTENCE_END = (
    r"[.!?;:][\"')\]]?(?=\s)(?<!\bv\.)(?<!identifier:)(?<!licen[cs]e:)(?<!free software[;:])(?<!foundation;)"
    r"|\n[^\S\n]*+(?:\n|(?=[0-9]\.\s))"
)
_NOT_WORD_OR_VERSION = r"[^\p{L}\p{N}.©]+|(?<![0-9])\.|\.(?![0-9])"


def scan_licences(
    docs: DataFrame,
    *,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    names: Mapping[str, str] = NAME_PATTERNS,
    rules: Sequence[LicenceRule] = RULES,
    keywords: str = KEYWORD_PATTERN,
) -> DataFrame:
    """Add ``licence_sentences``, ``licences`` and ``licence_kind`` columns without a shuffle.

    ``licence_sentences`` lists the identifiers in order, with ``UNKNOWN`` for an unrecognised sentence
    containing a keyword and ``DENIAL`` for a negated grant. ``licences`` lists the distinct licences in
    order of appearance. A grant covering only part of the work does not override reserved rights.
    ``licence_kind`` is the most restrictive kind detected. If no licence matches, it is ``unrecognised``
    when ``licence_sentences`` is non-empty and ``none`` otherwise, including for null and empty texts.
    Each row is scanned independently and in full, regardless of its id.
    """
    referenced_ids = {name.rstrip("?") for rule in rules for name in rule.sentences}
    if (
        not rules
        or referenced_ids - {*sentences, *names}
        or {rule.kind for rule in rules} - set(LICENCE_KINDS)
    ):
        raise ValueError(
            "there must be rules, and they may use only known sentences and kinds"
        )

    def classify_sentence(sentence: Column) -> Column:
        identifiers = _extract_identifiers(
            _tag_sentence(_normalise_sentence(sentence), sentences, names), rules
        )
        return when(sentence.rlike(keywords), identifiers).when(
            sentence.rlike(r"\p{L}"), lit([_PROSE_MARKER])
        )

    def scan_text(text: Column) -> Column:
        identifiers = flatten(
            array_compact(transform(split(text, _SENTENCE_END), classify_sentence))
        )
        return when(text.rlike(keywords), identifiers).otherwise(
            array().cast("array<string>")
        )

    def resolve_licences(identifiers: Column) -> Column:
        return let(
            _match_rules(identifiers, rules),
            lambda indices: _build_report(identifiers, indices, rules),
        )

    return expand_struct(
        docs, let(let(lower(text_or_empty()), scan_text), resolve_licences)
    )


def _normalise_sentence(sentence: Column) -> Column:
    cleaned = regexp_replace(
        regexp_replace(sentence, "licenc", "licens"), _NOT_WORD_OR_VERSION, " "
    )
    return regexp_replace(concat(lit(" "), cleaned, lit(" ")), " {2,}", " ")


def _tag_sentence(
    text: Column, sentences: Mapping[str, str], names: Mapping[str, str]
) -> Column:
    """Replace known sentence patterns with ``<IDENTIFIER>`` and licence names with ``@IDENTIFIER``."""
    for patterns, tag_format in ((sentences, "<{}>"), (names, "@{}")):
        for identifier, pattern in patterns.items():
            text = regexp_replace(
                text, f" (?:{pattern})(?= )", f" {tag_format.format(identifier)}"
            )
    return text


def _extract_identifiers(tagged: Column, rules: Sequence[LicenceRule]) -> Column:
    """Return the identifiers a tagged sentence asserts, in order. A prose marker precedes each partial grant."""
    open_licences = [rule for rule in rules if rule.kind != LICENCE_KINDS[0]]
    leading_ids = {
        next(name for name in rule.sentences if not name.endswith("?"))
        for rule in open_licences
    }
    grant = rf"(?:@\w+|<(?:{'|'.join(sorted(leading_ids))})>)"
    connectors = f"(?: (?:{NAME_CONNECTOR_PATTERN})(?= )){{0,8}}"
    grants = f" {grant}(?:{connectors} {grant}){{0,16}}"

    negated_grant = (
        f" (?:{NEGATION_PATTERN})(?: (?!(?:{CONTRAST_PATTERN}) )[^ <@]+){{0,8}}{grants}"
    )
    whole_work = f"(?:{WHOLE_WORK_PATTERN}|{NAME_CONNECTOR_PATTERN})"
    partial_grant = f" (?!{whole_work} )[^ <@]+(?=(?: {whole_work}){{0,30}} {grant})"
    asserted = regexp_replace(
        regexp_replace(tagged, negated_grant, f" <{DENIAL}>"),
        partial_grant,
        f" <{_PROSE_MARKER}>",
    )

    heading = f"^{connectors}{grants}{connectors}(?: $|(?: [0-9]+)? [a-z]+ [0-9]{{4}} )"
    versioned_grant = f" (?:is|are)(?= @[A-Z_]+[0-9]){grants}"
    declaration_pattern = f" {GRANT_PATTERN}{grants}|{heading}|{versioned_grant}|{grants} licensed |<[^>]+>"
    declarations = array_join(
        regexp_extract_all(asserted, lit(declaration_pattern), 0), " "
    )
    identifiers = regexp_extract_all(declarations, lit("[<@]([^ >]+)"), 1)
    return let(
        identifiers,
        lambda ids: when(size(array_remove(ids, _PROSE_MARKER)) > 0, ids).otherwise(
            lit([UNKNOWN])
        ),
    )


def _match_rules(identifiers: Column, rules: Sequence[LicenceRule]) -> Column:
    """Return the indices of matching rules in order of appearance. Each match consumes its identifiers."""
    encoded = concat(lit("<"), array_join(identifiers, "><"), lit(">"))
    for index, rule in enumerate(rules):
        pattern = "".join(
            f"(?:<{name[:-1]}>)?" if name.endswith("?") else f"<{name}>"
            for name in rule.sentences
        )
        encoded = regexp_replace(encoded, pattern, f"#{index}")
    return regexp_extract_all(encoded, lit("#([0-9]+)"), 1).cast("array<int>")


def _build_report(
    identifiers: Column, rule_indices: Column, rules: Sequence[LicenceRule]
) -> Column:
    def lookup_by_rule(values: list) -> Column:
        return transform(rule_indices, lambda index: lit(values)[index])

    sentence_ids = array_remove(identifiers, _PROSE_MARKER)
    strictest_kind = get(
        lit(list(LICENCE_KINDS)),
        array_min(lookup_by_rule([LICENCE_KINDS.index(rule.kind) for rule in rules])),
    )
    return struct(
        sentence_ids.alias("licence_sentences"),
        array_distinct(lookup_by_rule([rule.licence for rule in rules])).alias(
            "licences"
        ),
        coalesce(
            strictest_kind,
            when(size(sentence_ids) > 0, "unrecognised").otherwise("none"),
        ).alias("licence_kind"),
    )
