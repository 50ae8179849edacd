"""Sentence-based licence detection in pure Spark SQL, without a shuffle.

Each text is split into sentences. Those containing legal terms are normalised and mapped to the
identifier of the first sentence pattern they match. Rules are then applied in order to the sequence
of identifiers, each consuming what it matches (German, Manabe and Inoue, 2010). As a result, no
licence is reported for a text that only mentions or denies one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_union,
    coalesce,
    col,
    format_string,
    get,
    lit,
    lower,
    regexp_replace,
    rlike,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from daybook.llm.batches import select_id_and_text

UNKNOWN = "UNKNOWN"

# Whitespace after closing punctuation, or a blank line. Notices wrap, so a newline is not enough.
_SENTENCE_BREAK_PATTERN = (
    r"(?i)[.!?:](?<!\bv\.|\bver\.|identifier:|licen[sc]e:)[\"')]*\s+|\n[ \t\r#*/]*\n"
)
_LEGAL_TERMS_PATTERN = (
    "licen|right|warrant|distribut|permission|provided|domain|under|endorse|advertis"
)

# Applied in order to a lower-cased sentence.
_NORMALISATIONS = (
    (r"(?<=\d)\+", " or later"),
    ("[^a-z0-9]+", " "),
    ("licenc", "licens"),
    (r"(?:\b|(?<=gpl))v(?:ersion|er)? ?(?=\d)", " "),
    (" +", " "),
    ("(?:gnu )?affero general public license|gnu agpl", "agpl"),
    ("(?:gnu )?(?:lesser|library) general public license|gnu lgpl", "lgpl"),
    ("(?:gnu )?general public license|gnu gpl", "gpl"),
    ("mozilla public license", "mpl"),
    ("eclipse public license", "epl"),
    ("apache (?:software )?license", "apache"),
    ("creative commons attribution", "cc by"),
    ("non ?commercial", "nc"),
    ("share ?alike", "sa"),
    ("no ?deriv(?:ative)?s", "nd"),
    ("(?: as)? published by the free software foundation(?: either)?", ""),
)

_GRANT_PATTERN = (
    r"(?:\b(?:licensed|released|distributed|published|available|provided|modify it) under"
    r"|\bis subject to|\bis governed by|\bspdx license identifier|^license)"
    r" (?:either )?(?:the terms of )?(?:the |an? )?"
)
_OR_LATER_PATTERN = " (?:0 )?(?:of the license )?or (?:at your option )?(?:any )?later"
_GNU_VERSIONS = (
    ("AGPL", "3.0"),
    ("LGPL", "3.0"),
    ("LGPL", "2.1"),
    ("GPL", "3.0"),
    ("GPL", "2.0"),
)
_CC_TERMS = ("BY-NC-ND", "BY-NC-SA", "BY-NC", "BY-ND", "BY-SA", "BY")

# SPDX identifier -> normalised name pattern for single-sentence grants, most specific first.
_LICENSE_NAME_PATTERNS = {
    "MIT OR Apache-2.0": "(?:mit (?:license )?or (?:the )?apache 2|apache 2 0 or (?:the )?mit)",
    "Apache-2.0": "apache 2",
    "MIT": "mit",
    "ISC": "isc",
    "BSD-3-Clause": "(?:bsd 3 clause|3 clause bsd|new bsd)",
    "BSD-2-Clause": "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "MPL-2.0": "mpl 2",
    "EPL-2.0": "epl 2",
    **{
        f"{family}-{version}-{spdx_suffix}": family.lower()
        + " "
        + version.removesuffix(".0").replace(".", " ")
        + suffix_pattern
        for family, version in _GNU_VERSIONS
        for spdx_suffix, suffix_pattern in (
            ("or-later", _OR_LATER_PATTERN),
            ("only", ""),
        )
    },
    **{
        f"CC-{terms}-{version}.0": f"cc {terms.lower().replace('-', ' ')} {version} 0"
        for terms in _CC_TERMS
        for version in (4, 3)
    },
    "CC0-1.0": "(?:cc0|creative commons zero)",
    "Unlicense": "unlicense",
}

# Sentence identifier -> pattern for the normalised sentence. The first match takes precedence.
SENTENCE_PATTERNS = {
    "DENIAL": r"\b(?:not|never|no longer|isn t) (?:been |be )?" + _GRANT_PATTERN,
    **{
        f"GRANTS:{spdx}": rf"{_GRANT_PATTERN}{name}\b"
        for spdx, name in _LICENSE_NAME_PATTERNS.items()
    },
    "MIT_PERMISSION": "permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_CONDITION": "the above copyright notice and this permission notice shall be included",
    "ISC_PERMISSION": "permission to use copy modify and (?:or )?distribute this software for any"
    " purpose with or without fee is hereby granted provided that",
    "BSD_PERMISSION": "redistribution and use in source and binary forms with or without modif",
    "BSD_SOURCE": "redistributions of source code must retain the above copyright notice",
    "BSD_BINARY": "redistributions in binary form must reproduce the above copyright notice",
    "BSD_ADVERTISING": "all advertising materials mentioning features or use of this software",
    "BSD_ENDORSEMENT": "be used to endorse or promote products derived from this software",
    "UNLICENSE_RELEASE": "this is free and unencumbered software released into the public domain",
    "APACHE_COPY": "you may obtain a copy of the license at",
    "APACHE_AS_IS": "unless required by applicable law or agreed to in writing",
    "SEE_LICENSE": "see the (?:license for the specific language|[al]?gpl for more details)",
    "GNU_NO_WARRANTY": "is distributed in the hope that it will be useful but without any warranty",
    "GNU_COPY": "you should have received a copy of the [al]?gpl",
    "AS_IS": "(?:the|this) software is provided (?:by .{1,120} )?as is",
    "RIGHTS_RESERVED": r"\ball rights reserved\b",
    "COPYRIGHT": r"\bcopyright (?:c )?\d{4}\b",
}

# Ordered rules of (licence, consecutive sentence identifiers). A trailing "?" means optional.
_BSD_CLAUSES = ("RIGHTS_RESERVED?", "BSD_PERMISSION", "BSD_SOURCE", "BSD_BINARY")
LICENSE_RULES = (
    ("BSD-4-Clause", (*_BSD_CLAUSES, "BSD_ADVERTISING", "BSD_ENDORSEMENT", "AS_IS?")),
    ("BSD-3-Clause", (*_BSD_CLAUSES, "BSD_ENDORSEMENT", "AS_IS?")),
    ("BSD-2-Clause", (*_BSD_CLAUSES, "AS_IS")),
    ("MIT", ("RIGHTS_RESERVED?", "MIT_PERMISSION", "MIT_CONDITION", "AS_IS?")),
    ("ISC", ("RIGHTS_RESERVED?", "ISC_PERMISSION", "AS_IS")),
    ("Unlicense", ("UNLICENSE_RELEASE",)),
    *((spdx, (f"GRANTS:{spdx}",)) for spdx in _LICENSE_NAME_PATTERNS),
    ("LicenseRef-All-Rights-Reserved", ("RIGHTS_RESERVED",)),
)


def _has_legal_terms(text: Column) -> Column:
    return lower(text).rlike(_LEGAL_TERMS_PATTERN)


def _normalise(sentence: Column) -> Column:
    normalised = lower(sentence)
    for pattern, replacement in _NORMALISATIONS:
        normalised = regexp_replace(normalised, pattern, replacement)
    return trim(normalised)


def _classify_sentence(sentence: Column) -> Column:
    matches = (
        when(sentence.rlike(pattern), name)
        for name, pattern in SENTENCE_PATTERNS.items()
    )
    return coalesce(*matches, lit(UNKNOWN))


def _sequence_pattern(sentence_ids: tuple[str, ...]) -> str:
    return "".join(
        rf"(?:\Q<{s.rstrip('?')}>\E){'?' * s.endswith('?')}" for s in sentence_ids
    )


def _apply_rules(sentence_ids: Column) -> Column:
    """Return matching licences in rule order. Matches are masked so later rules can't span them."""

    def apply_rule(acc: Column, rule: Column) -> Column:
        name, pattern = rule[0], rule[1]
        updated = struct(
            regexp_replace(acc["rest"], pattern, "-").alias("rest"),
            array_union(acc["found"], array(name)).alias("found"),
        )
        return when(rlike(acc["rest"], pattern), updated).otherwise(acc)

    rules = lit(
        [[name, _sequence_pattern(rule_ids)] for name, rule_ids in LICENSE_RULES]
    )
    empty_array = array().cast("array<string>")
    sequence = format_string("<%s>", array_join(sentence_ids, "><"))
    initial_state = struct(sequence.alias("rest"), empty_array.alias("found"))
    licenses = aggregate(rules, initial_state, apply_rule, lambda acc: acc["found"])
    return when(size(sentence_ids) > 0, licenses).otherwise(empty_array)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``license``, ``licenses``, ``sentence_ids`` and ``n_unknown`` per row.

    ``licenses`` holds SPDX identifiers in rule order, and ``license`` is the first or null.
    ``sentence_ids`` identifies the legal sentences in text order; ``n_unknown`` counts those that
    match no known pattern and may need manual review. Texts are never truncated.

    A null or empty text has no sentences and no licence. Rows are scanned independently, including
    duplicates and rows with a null id. Empty input gives an empty result.
    """
    legal_sentences = F.filter(split("text", _SENTENCE_BREAK_PATTERN), _has_legal_terms)
    identifiers = transform(transform(legal_sentences, _normalise), _classify_sentence)
    sentence_ids = when(_has_legal_terms(col("text")), identifiers).otherwise(array())
    return (
        select_id_and_text(docs)
        .select("doc_id", sentence_ids.alias("sentence_ids"))
        .withColumn("licenses", _apply_rules(col("sentence_ids")))
        .select(
            "doc_id",
            get("licenses", 0).alias("license"),
            "licenses",
            "sentence_ids",
            size(F.filter("sentence_ids", lambda name: name == UNKNOWN)).alias(
                "n_unknown"
            ),
        )
    )
