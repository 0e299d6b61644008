"""Generate training examples for an unlabelled corpus by inserting synthetic PII and hard negatives into its text.

All values are randomly generated; none are taken from real people.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from random import Random

from lastro.llm.pii.crf import Example
from lastro.llm.pii.patterns import Span, find_base_spans, passes_luhn

# Template syntax: `#` is a digit, `^` an uppercase letter, `~` a hex digit, `$` a letter or digit, and `{name}` a
# named placeholder.
ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": "0123456789abcdef",
    "$": string.ascii_letters + string.digits * 2,
}
PLACEHOLDER_VALUES = {
    "given": "Ana Anna Carlos David Emma Hans James Jean João John Julia Laura Lucas Maria Mary Paul Pedro".split(),
    "family": "Brown Costa Dubois García Jones López Martin Müller Santos Schmidt Silva Smith {Word} {Word}".split(),
    "user": ["{word}", "{word}.{word}", "{word}##", "{word}.##", "{word}_{word}"],
    "top": ["com", "org", "net", "example"],
    "byte": [str(number) for number in range(256)],
    "small": ["#", "##", "###", "####"],
    "month": "January February March April May June July August September October November December".split(),
    "date": [
        "19##-0#-2#",
        "1#/0#/19##",
        "2#.0#.20##",
        "1# {month} 19##",
        "{month} 2#, 20##",
    ],
    "way": ["Street", "Avenue", "Road", "Lane", "Drive", "St", "Ave"],
}

# Maps each entity kind to (context prefixes, value templates). An empty prefix means that the value is recognizable
# from its format alone.
ENTITY_TEMPLATES = {
    "email": (
        ["", "", "email: ", "write to "],
        [
            "{user}@{word}.{top}",
            "{user}@{word}#.{word}.{top}",
            "{user} [at] {word} [dot] {top}",
            "{user}(at){word}(dot){top}",
            "{user} at {word} dot {top}",
        ],
    ),
    "ip": (
        ["", "", "IP ", "host "],
        ["{byte}.{byte}.{byte}.{byte}", "2001:db8:~~~~:~~~~:~~~:~~~~:~~~~:~~~#"],
    ),
    "card": (
        ["", "", "card ", "Visa "],
        [
            "################",
            "#### #### #### ####",
            "####-####-####-####",
            "3### ###### #####",
        ],
    ),
    "phone": (
        ["", "", "call ", "phone: ", "Tel. "],
        [
            "+# (###) ###-####",
            "+## ## #### ####",
            "+############",
            "(###) ###-####",
            "###-###-####",
            "(##) 9####-####",
        ],
    ),
    "secret": (
        [
            'token = "',
            'TOKEN = "',
            "api_key=",
            'secret: "',
            "password: ",
            "Bearer ",
            "access_token: ",
        ],
        ["~" * 32, "~" * 40, "$" * 24, "$" * 40, "sk-" + "$" * 32, "ghp_" + "$" * 36],
    ),
    "person": (
        ["", "Dear ", "Mr. ", "Mrs. ", "Dr. ", "name: ", "my name is ", "signed, "],
        ["{given} {family}"],
    ),
    "address": (
        ["", "", "lives at ", "address: "],
        [
            "{small} {Word} {way}",
            "{small} {Word} {Word} {way}",
            "Rua {Word} {Word}, {small}",
            "Avenida {Word}, {small}",
        ],
    ),
    "birth_date": (
        ["born ", "born on ", "date of birth: ", "DOB ", "birthday "],
        ["{date}"],
    ),
    "national_id": (
        ["", "SSN ", "CPF ", "tax ID: "],
        ["###-##-####", "###.###.###-##"],
    ),
    "iban": (
        ["", "IBAN ", "account "],
        ["^^## #### #### #### #### ##", "^^## ^^^^ #### #### #### ##"],
    ),
}
ENTITY_KINDS = tuple(ENTITY_TEMPLATES)

# Numbers, codes and capitalized words that resemble PII but are not.
HARD_NEGATIVES = [
    *(
        "{small}",
        "{small}, {small}, {small}",
        "#.#",
        "##.##",
        "#,###,###",
        "##%",
        "+##",
        "+# ###",
    ),
    *("19##", "20##-20##", "{date}", "on {date}", "1#:##", "1#:##:##"),
    *(
        "version #",
        "Version #.#",
        "v#.##.#",
        "^^ ^^-^^ #.#",
        "page {small}",
        "({small})",
        "[##]",
    ),
    *(
        "{small} {word}",
        "{small} {Word}",
        "{word}#",
        "^^^-####",
        "order ########",
        "ISBN 978-#-###-#####-#",
    ),
    *(
        "##########",
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "9##.{byte}.3##.{byte}",
    ),
    *(
        "@{word}",
        "{word} @ {word}",
        "{word} dot {word}",
        "{word}.{top}/{word}/#####",
        '{word} = "{word}#"',
    ),
    *("commit " + "~" * 40, "md5 " + "~" * 32, "~" * 40),
    *(
        "{Word} {Word}",
        "{Word}. {Word} {Word}",
        "{word}, {Word} {Word}",
        "the {Word} {Word}",
    ),
    *("the ^^^ {Word} {Word} {Word}, version #", "the {Word} {Word}, {Word} #.#"),
]
ENDINGS = ["", "", "", "", ".", ",", ";", "!", "!!", ")", "...", " |"]
ENTITY_FRACTION = 0.55
# Choices for the number of context words on each side. Includes 0 because entities often start or end a line.
CONTEXT_WORD_COUNTS = [0, 1, 3, 3]


def generate_synthetic_examples(
    corpus_lines: Sequence[str], num_examples: int, seed: int
) -> list[Example]:
    """Generate labelled lines, each with one or two entities or hard negatives amid words from `corpus_lines`."""
    rng = Random(seed)
    phrases = [words for line in corpus_lines if (words := line.split())] or [
        ["some", "plain", "words."]
    ]
    vocabulary = [
        word.lower()
        for words in phrases
        for word in words
        if re.fullmatch("[A-Za-z]{3,}", word)
    ] or ["word"]
    examples = []
    for _ in range(num_examples):
        words = rng.choice(phrases)
        split_idx = rng.randint(0, len(words))
        line, spans = (
            " ".join(
                words[max(split_idx - rng.choice(CONTEXT_WORD_COUNTS), 0) : split_idx]
            ),
            [],
        )
        for _ in range(rng.choice([1, 1, 1, 2])):
            kind, prefix, value = _sample_entity(rng, vocabulary)
            line = f"{line} {prefix}".lstrip()
            if kind:
                spans.append(Span(kind, len(line), len(line) + len(value)))
            suffix = rng.choice([*ENDINGS, rng.choice(string.punctuation) * 3])
            line += value + '"' * prefix.endswith('"') + suffix
        examples.append(
            (
                " ".join(
                    [
                        line,
                        *words[split_idx : split_idx + rng.choice(CONTEXT_WORD_COUNTS)],
                    ]
                ),
                spans,
            )
        )
    return examples


def _sample_entity(
    rng: Random, vocabulary: Sequence[str]
) -> tuple[str | None, str, str]:
    """Return a random (kind, prefix, value) tuple. The kind is None for a hard negative."""
    kind = rng.choice(ENTITY_KINDS) if rng.random() < ENTITY_FRACTION else None
    prefixes, templates = ENTITY_TEMPLATES[kind] if kind else ([""], HARD_NEGATIVES)
    prefix = rng.choice(prefixes)
    template = rng.choice(templates)
    if kind == "person" and prefix and rng.random() < 0.5:
        template = "{Word} {Word}"
    while True:
        value = _fill_template(template, rng, vocabulary)
        if (
            passes_luhn(re.sub("[ -]", "", value))
            if kind == "card"
            else kind or not find_base_spans(value)
        ):
            return kind, prefix, value


def _fill_template(template: str, rng: Random, vocabulary: Sequence[str]) -> str:
    def replace_placeholder(match: re.Match) -> str:
        if match[0] in ALPHABETS:
            return rng.choice(ALPHABETS[match[0]])
        if match[1] in PLACEHOLDER_VALUES:
            return _fill_template(
                rng.choice(PLACEHOLDER_VALUES[match[1]]), rng, vocabulary
            )
        word = rng.choice(vocabulary)
        return word.title() if match[1] == "Word" else word

    return re.sub(r"\{(\w+)\}|[#^~$]", replace_placeholder, template)
