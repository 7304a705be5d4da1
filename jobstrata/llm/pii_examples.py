"""Synthetic labelled training data for the PII tagger. All values are randomly generated.

Each line embeds PII, or a hard negative that resembles it, among filler words. Labelled lines from your own
corpus can supplement or replace these examples.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from jobstrata.llm.span_tagger import Span, is_card_number

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)

# Template syntax: {a|b} is a choice, {9:4} is four characters from an alphabet below ({9:2-6}: two to six), {card}
# is a long number that passes card validation and {serial} one that fails it, and «...» marks the span.
ALPHABETS = {
    "9": string.digits,
    "x": string.ascii_lowercase,
    "X": string.ascii_uppercase,
    "h": "0123456789abcdef",
    "H": "0123456789ABCDEF",
    "U": string.ascii_uppercase + "234567",
    "a": string.ascii_letters + string.digits,
}
_NAME = "{X:1}{x:2-9}"
_SECRET_NAME = "{password|passwd|pwd|secret|token|apikey|api_key|access_token|client_secret|Password|TOKEN|API_KEY}"
_NON_SECRET_NAME = "{commit|sha|checksum|id|hash|digest|build|request_id|etag|revision}"
PII_TEMPLATES = {
    "secret": [
        *(
            _SECRET_NAME + assignment.format(f"«{value}»")
            for assignment in (
                "{{=|=| = |: }}{}",
                '{{=| = | = |: |": }}"{}"',
                "{{=| = |: }}'{}'",
            )
            for value in ("{h:7-39}{9:1}", "{a:6-40}{9:1}{a:2}")
        ),
        "«{AKIA|ASIA}{U:16}»",
        "«{AKIA|ASIA}{U:16}»",
        "«AKIA{X:16}»",
        "«{ghp_|gho_|sk-|sk_live_|AIza|glpat-}{a:22-40}»",
        "«xoxb-{9:11}-{a:24}»",
        "{Authorization: |}Bearer «{a:24-60}»",
    ],
    "person": [
        f"{{Mr.|Mrs.|Ms.|Dr.|Prof.|Mr|Mrs|Herr|Frau|Madame|Monsieur|Señor|Señora}} «{_NAME} {_NAME}»",
        f"{{Mr.|Mrs.|Ms.|Dr.|Prof.|Mr|Mrs|Herr|Frau|Madame|Monsieur|Señor|Señora}} «{_NAME}» {{x:2-7}}",
        f"{{My name is|my name is|Signed-off-by:|Author:|Full name:}} «{_NAME} {_NAME}»",
    ],
    "national_id": ["{SSN |SSN: |social security number |||}«{9:3}-{9:2}-{9:4}»"],
    "card_number": ["{card |}«{card}»", "{9:3}-{9:4} «{card}»"],
    "phone_number": [
        "«+{9:1-2} ({9:3}) {9:3}-{9:4}»",
        "{call |Tel. |phone: |||}«({9:3}) {9:3}-{9:4}»",
        "{call |Tel. |phone: |||}«{9:3}-{9:3}-{9:4}»",
        "{call|Tel.|Tel:|phone:|mobile|fax} «0{9:2-4} {9:6-8}»",
    ],
    "spelled_email": [
        "«{x:3-9} [at] {x:3-9} [dot] {com|org|net|de}»",
        "«{x:3-9}(at){x:3-9}.{com|org|net|de}»",
    ],
    "ipv6": ["«{h:4}:{h:1-4}:{h:1-4}:{h:1-4}:{h:1-4}:{h:1-4}:{h:1-4}:{h:1-4}»"],
    "iban": [
        "{IBAN|IBAN:} «{X:2}{9:16-22}»",
        "{IBAN |IBAN: |}«{X:2}{9:2} {9:4} {9:4} {9:4} {9:4} {9:2-4}»",
    ],
}
NEGATIVE_TEMPLATES = [
    _NON_SECRET_NAME + "{ |=| = |: }{h:7-64}",
    _NON_SECRET_NAME + '{=| = |: }"{H:16-40}"',
    "{h:16-64}",
    "{U:16-24}",
    "{a:8-40}",
    "{X:16-24}",
    "{x:16-30}",
    "{X:1}{x:15-24}",
    "{h:8}-{h:4}-{h:4}-{h:4}-{h:12}",
    "{order |invoice |no. ||}{9:1-12}",
    "{order |invoice |no. ||}{serial}",
    "{9:4} {9:4} {9:4} {9:4}",
    "{version |Version |v|}{9:1}.{9:1-2}{|.|.0|-beta}",
    "{9:1-3}.{9:1-3}.{9:1-3}.{9:1-3}",
    "{9:4}-{9:2}-{9:2} {9:2}:{9:2}:{9:2}",
    "{pages |}{9:2-4}-{9:2-4}",
    "({9:1-4}) {x:2-8}",
    "{x:2-9}.{9:2}@{x:3-8}.{com|org}",
    "{x:3-9}{=| = |: }{a:1-12}",
    '{x:3-9} = "{x:3-12}"',
    "{X:2-4}-{X:2-3} {9:1}.{9:1}",
    "https://{x:4-9}.org/{x:3-9}/{a:4-30}",
    _SECRET_NAME + " {x:2-12} {x:2-9}",
    _SECRET_NAME + "{.|,|:} " + _NAME,
    "{the name is|call|at|dot|phone|mobile|author|bearer|number} {x:2-9}",
    f"{{is|the|in|by|under the|of}} {_NAME} {_NAME}",
    f"{{x:2-6}}. {_NAME}{{.|,|}} {_NAME}",
    f"{_NAME}. {_NAME} {_NAME} {_NAME}",
    "{(|[|'}{x:2-9}{)|]|'}",
    "{x:2-6}.{x:2-4} {x:2-6}.{x:2-4} {x:2-6}{.|-|'|/|_}{x:2-4}",
]
_COMMON_WORDS = (
    "{the|of|and|to|in|a|is|at|on|for|my|dot|with|de|la|le|et|el|en|der|die|und}"
)
_FILLERS = (
    ["{x:1-12}"] * 6
    + [_COMMON_WORDS] * 3
    + [_NAME, _NAME, _COMMON_WORDS.title(), "{X:1-10}", "{9:1-12}"]
)
_PLACEHOLDER_PATTERN = re.compile(r"\{(?:(\w):(\d+)(?:-(\d+))?|([^{}]*))\}")


def synthetic_examples(
    spark: SparkSession, num_lines: int = 3_000, seed: int = 0
) -> DataFrame:
    """Return generated training lines as a DataFrame of `text` and `spans`."""
    return spark.createDataFrame(
        generate_example_lines(num_lines, seed), LABELLED_SCHEMA
    )


def generate_example_lines(num_lines: int, seed: int) -> list[tuple[str, list[Span]]]:
    """Generate lines with their spans. Templates are used about equally often, and some lines combine two."""
    rng = random.Random(seed)
    templates = [
        (kind, template) for kind in PII_TEMPLATES for template in PII_TEMPLATES[kind]
    ] + [("", template) for template in NEGATIVE_TEMPLATES]
    examples = []
    for index in range(num_lines):
        primary = templates[index % len(templates)]
        selected = rng.choices(
            [[primary], [primary, primary], [primary, rng.choice(templates)]], [6, 1, 3]
        )[0]
        values = [
            _render_template(template, rng) + _random_punctuation(rng)
            for _, template in selected
        ]
        line = " ".join([*_random_filler(rng), *values, *_random_filler(rng)])
        spans = []
        for kind in (kind for kind, _ in selected if kind):
            spans.append(Span(kind, line.index("«"), line.index("»") - 1))
            line = line.replace("«", "", 1).replace("»", "", 1)
        examples.append((line, spans))
    return examples


def _random_filler(rng: random.Random) -> list[str]:
    """Generate a few mixed words or, occasionally, a run in one style (like a heading) or a repeated word (like spam)."""
    style = rng.choice(_FILLERS)
    mixed = [
        _render_template(rng.choice(_FILLERS), rng) + _random_punctuation(rng)
        for _ in range(rng.randint(0, 3))
    ]
    same_style = [_render_template(style, rng) for _ in range(rng.randint(4, 16))]
    return rng.choices(
        [mixed, same_style, same_style[:1] * len(same_style)], [18, 1, 2]
    )[0]


def _random_punctuation(rng: random.Random) -> str:
    noise = rng.choice(["", " "]) + rng.choice("!?;|#$%&*") * rng.randint(1, 3)
    return rng.choices(["", ".", ",", noise], [6, 1, 1, 2])[0]


def _render_template(template: str, rng: random.Random) -> str:
    def render_placeholder(match: re.Match) -> str:
        alphabet, min_length, max_length, choices = match.groups()
        if choices in ("card", "serial"):
            numbers = iter(lambda: _render_template("{9:13-19}", rng), None)
            return next(
                number
                for number in numbers
                if is_card_number(number) == (choices == "card")
            )
        if not alphabet:
            return rng.choice(choices.split("|"))
        return "".join(
            rng.choices(
                ALPHABETS[alphabet],
                k=rng.randint(int(min_length), int(max_length or min_length)),
            )
        )

    return _PLACEHOLDER_PATTERN.sub(render_placeholder, template)
