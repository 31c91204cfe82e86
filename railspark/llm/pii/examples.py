"""Generate labelled sentences for training a tagger without manual annotation.

Synthetic entities are inserted between filler words or phrases from a corpus. In a template, # is a
digit, A an uppercase letter, h a hexadecimal digit, * any letter or digit, and ~ a letter from a
caseless script.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence

from railspark.llm.pii import lexicon
from railspark.llm.pii.patterns import Span, match_patterns
from railspark.llm.pii.semi_crf import KINDS, Example

# Templates that are PII in any context.
UNAMBIGUOUS_TEMPLATES = {
    "email": [
        "{word}@{word}.com",
        "{word}.##@{word}#.{word}.org",
        "{word}.{word}@{word}.net",
        "{word} [at] {word} [dot] com",
        "{word}.{word} (at) {word} (dot) org",
        "{word}[at]{word}.com",
        "{given}.{family} [at] {word} [dot] com",
        "{given} (at) {word} (dot) com",
    ],
    "ip": ["#hhh:#hhh:#hhh:#hhh:#hhh:#hhh:#hhh:#hhh", "2001:hh#::h#hh:h#h:#hhh"],
    "phone": [
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0## #### ####",
        "+# (###) ###-####",
        "+## ## #### ####",
    ],
    "name": [
        "{Given} {Family}",
        "{Given} {Word}",
        "{Word} {Family}",
        "{Given} {Given} {Family}",
        "{Given} A. {Word}",
        "{Given} {Word}-{Word}",
    ],
    "address": [
        "## {Word} {Street}",
        "### {Word} {Word} {Street}",
        "#### {Word} {Street}",
        "## {Rue} {Word}",
    ],
    "identity": ["###-##-####"],
    "iban": [
        "AA## #### #### #### #### ##",
        "AA## AAAA #### #### #### ##",
        "AA" + "#" * 20,
    ],
}
# Templates that are PII only after a cue word; without one they serve as negative examples.
CUED_TEMPLATES = {
    "card": ["#### #### #### ####", "####-####-####-####", "#" * 16],
    "phone": ["#" * 10, "### ### ###", "###-####", "0### #######"],
    "name": [
        "{Word} {Word}",
        "{Word} {Word}",
        "{Word}-{Word} {Word}",
        "~~~",
        "~~~~ ~~~~",
    ],
    "birthdate": [
        "##/##/19##",
        "19##-##-##",
        "##.##.19##",
        "# {Month} 19##",
        "{Month} ##, 19##",
    ],
    "identity": ["#" * 9, "A########"],
    "secret": ["#" + "h" * 39, "#" + "h" * 31, "#" + "*" * 23, "***#******", "{word}"],
}
# Templates that are never PII.
NEGATIVE_TEMPLATES = [
    *[
        "#",
        "##",
        "###",
        "####",
        "#####",
        "#.#",
        "#.##.#",
        "v#.#.#",
        "#,###.##",
        "##:##",
        "##%",
    ],
    *[
        "19##-20##",
        "###-#-##-######-#",
        "###.##.###.##",
        "#.#.###.###",
        "{word} = {word}",
        "A#",
    ],
    *[
        "{Word} {Word} {Word}",
        "{Word} {Word}",
        "## {word}",
        "## {Word}",
        "@{word}",
        "{Word} #.#",
    ],
    *["AA AAAA", "AAAA AAAAAA AAA", "AAAAA. AAA AAAA, AA"],
]

_FILLER_WORDS = "the of and to in is was for on at by it a der die und la de et les el que y".split()
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
_ALPHABETS = {
    "#": string.digits,
    "A": string.ascii_uppercase,
    "h": string.digits + "abcdef",
    "*": string.ascii_letters + string.digits,
    "~": "山田王李김민محدאב",
}
_WORD_LISTS = {
    "{Given}": lexicon.GIVEN_NAMES,
    "{Family}": lexicon.FAMILY_NAMES,
    "{Street}": lexicon.STREET_WORDS,
    "{Rue}": lexicon.LEADING_STREET_WORDS,
    "{Month}": lexicon.MONTHS,
}
_PLACEHOLDER = re.compile(r"\{\w+\}|[#Ah*~]")


def corpus_examples(
    lines: Sequence[str], seed: int, n_synthetic: int = 3000
) -> Iterator[Example]:
    """Yield corpus lines labelled by pattern matching, then `n_synthetic` synthetic examples.

    Lines with a digit, `@` or `=` outside their pattern matches are skipped, since they may
    contain unlabelled PII.
    """
    corpus_words = []
    for line in lines:
        spans = match_patterns(line)
        candidate_offsets = (match.start() for match in re.finditer(r"[\d@=]", line))
        if all(
            any(start <= offset < end for _, start, end in spans)
            for offset in candidate_offsets
        ):
            if spans:
                yield line, spans
            else:
                corpus_words += line.split()
    yield from generate_synthetic_examples(n_synthetic, seed, corpus_words)


def generate_synthetic_examples(
    count: int, seed: int, corpus_words: Sequence[str] = ()
) -> Iterator[Example]:
    """Yield sentences containing synthetic entities and negative examples, with the entity spans.

    If `corpus_words` is non-empty, about half of the filler text is sampled from it as phrases.
    """
    rng = random.Random(seed)
    for _ in range(count):
        text = _generate_filler(rng, 0, corpus_words)
        spans = []
        for _ in range(rng.randint(1, 2)):
            kind, prefix, value, suffix = (
                _generate_entity(rng) if rng.random() < 0.6 else _generate_negative(rng)
            )
            text += prefix
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += (
                value
                + suffix
                + rng.choice([" ", " ", " ", ", ", ". ", "!! ", ".\n", " | "])
            )
            text += _generate_filler(rng, 3, corpus_words)
        yield text, spans


def _generate_entity(rng: random.Random) -> tuple[str, str, str, str]:
    kind = rng.choice([*KINDS, "name", "name", "phone", "secret"])
    if kind == "name" and rng.random() < 0.3:
        honorific = rng.choice(lexicon.HONORIFICS).title() + rng.choice([". ", " "])
        templates = [
            "{Word}",
            "{Family}",
            "{Word} {Word}",
            *UNAMBIGUOUS_TEMPLATES[kind],
        ]
        return kind, honorific, _fill_template(rng, rng.choice(templates)), ""
    if kind == "name" and rng.random() < 0.15:
        return (
            kind,
            "",
            _fill_template(rng, "{Word} {Word}"),
            f" {rng.choice(lexicon.REPORTING_VERBS)}",
        )
    template = rng.choice(
        UNAMBIGUOUS_TEMPLATES.get(kind, []) + CUED_TEMPLATES.get(kind, [])
    )
    if template == "{word}":
        return (
            kind,
            rng.choice(lexicon.CUES[kind]) + rng.choice(["=", " = "]),
            _generate_word(rng),
            "",
        )
    prefix, suffix = "", ""
    if template in CUED_TEMPLATES.get(kind, ()) or rng.random() < 0.3:
        prefix, suffix = _generate_cue_context(
            rng, lexicon.CUES[kind], assigned=kind == "secret"
        )
    return kind, prefix, _fill_template(rng, template), suffix


def _generate_negative(rng: random.Random) -> tuple[None, str, str, str]:
    if rng.random() < 0.15:
        return (
            None,
            f"{rng.choice(lexicon.CUES[rng.choice(KINDS)])} ",
            _generate_word(rng),
            "",
        )
    template = rng.choice(
        rng.choice(
            [
                NEGATIVE_TEMPLATES,
                NEGATIVE_TEMPLATES,
                NEGATIVE_TEMPLATES,
                *CUED_TEMPLATES.values(),
            ]
        )
    )
    prefix, suffix = "", ""
    if rng.random() < 0.3:
        prefix, suffix = _generate_cue_context(
            rng, lexicon.IMPERSONAL_CUES, assigned=rng.random() < 0.3
        )
    elif (
        template in NEGATIVE_TEMPLATES
        and "{Word} {Word}" not in template
        and rng.random() < 0.2
    ):
        prefix, suffix = _generate_cue_context(
            rng, lexicon.CUES[rng.choice(KINDS)], assigned=False
        )
    return None, prefix, _fill_template(rng, template), suffix


def _generate_cue_context(
    rng: random.Random, cues: list[str], assigned: bool
) -> tuple[str, str]:
    cue = rng.choice([str.lower, str.lower, str.title, str.upper])(rng.choice(cues))
    separators = (
        [' = "', "=", ": ", ": '", " "]
        if assigned
        else [" ", ": ", " is ", " on ", " me at "]
    )
    separator = rng.choice(separators)
    return cue + separator, separator[-1] if separator[-1] in "\"'" else ""


def _fill_template(rng: random.Random, template: str) -> str:
    def fill_slot(match: re.Match) -> str:
        slot = match[0]
        if slot in _ALPHABETS:
            return rng.choice(_ALPHABETS[slot])
        word = (
            rng.choice(_WORD_LISTS[slot.title()])
            if slot.title() in _WORD_LISTS
            else _generate_word(rng)
        )
        return word.title() if slot[1].isupper() else word

    return _PLACEHOLDER.sub(fill_slot, template)


def _generate_filler(
    rng: random.Random, min_words: int, corpus_words: Sequence[str]
) -> str:
    count = rng.randint(min_words, 4)
    if corpus_words and rng.random() < 0.5:
        start = rng.randrange(len(corpus_words))
        return "".join(f"{word} " for word in corpus_words[start : start + count])
    text = "".join(
        rng.choice([_generate_word(rng), rng.choice(_FILLER_WORDS)]) + " "
        for _ in range(count)
    )
    return text.capitalize() if text.count(" ") > 1 and rng.random() < 0.3 else text


def _generate_word(rng: random.Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
