"""Synthetic training examples for the PII tagger, for corpora without labels.

Synthetic PII mentions and hard negatives are inserted into a bounded sample of the corpus text.
Many can only be disambiguated by an earlier or later mention, which provides the training signal
for the skip edges.
"""

import random
import re
from itertools import count, cycle, islice
from string import ascii_lowercase
from typing import NamedTuple

from pyspark.sql import DataFrame

from stowline.llm.personal_patterns import Span, passes_luhn, pattern_spans
from stowline.llm.sampling import sample_excerpt, sample_distinct
from stowline.llm.words import sanitize_text

# Template slot values in English, German, French and Spanish. Each # becomes a random digit.
_SLOT_CHOICES = {
    "title": "Mr.|Mrs.|Ms.|Dr.|Prof.|Dear|Name:|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sra.",
    "call": "Phone:|phone|telephone|Tel.|tel:|call|mobile|fax|Telefon:|téléphone|teléfono|móvil",
    "pay": "card|Card:|Visa|Mastercard|Kreditkarte|carte|tarjeta",
    "item": "order|invoice|ISBN|version|part|ref.|Rechnung|commande|pedido",
    "line": "###-###-{last4}|###.###.{last4}|(###) ###-{last4}|###-{last4}|0#####{last4}",
    "abroad": "+1 (###) ###-{last4}|+## ## #### {last4}|+##-###-###-{last4}|+#######{last4}",
    "account": "############{last4}|####-####-####-{last4}|****{last4}|xxxx-xxxx-xxxx-{last4}",
    "host": "1##.##.#.1##|##.1##.1##.##|1##.1##.##.#",
    "noun": "name|name.|name,|name)|(name)",
    "code": "{given}.{site}|{given}_{site}|{Given}.{site}()|{site}_{given}_{Family}|e.g.|{site}.py",
    "figure": "19##|20##-0#-1#|##.##|#,###|##%|#.#.#|##:##|#|##|###|#####|v#.#|A#|##/##/20##",
}
# Templates mark a labelled mention as [kind text]. Each ~ is replaced with words from the corpus.
_EXAMPLE_TEMPLATES = (
    "~ {title} [name {Given} {Family}] ~ [name {Family}] ~",
    "~ {title} [name {Family}], ~ [name {Family}] ~ [name {Family}]. ~",
    "~ [name {Given} {Family}] ~ {title} [name {Given} {Family}]. ~",
    "~ {title} [name {Given} {Family}], ~",
    "~ {title} [name {Family}] ~",
    "~ Name: [name {Given} {Family}] ~ [name {Family}] ~",
    "~ [name {Given} {Family}] ~ [email {given}.{family}@{site}.com] ~",
    "~ [email {given}_{family}@{site}.org] ~ [name {Given} {Family}] ~",
    "~ [email {given}.{family}@{site}.net] ~ [email {given}.{family}] ~",
    "~ [email {given}{last2}@{site}.com] ~ [email {given}{last2}] ~",
    "~ {call} [phone {line}] ~",
    "~ {call} {given} {family} [phone {line}] ~",
    "~ {call} [phone {line}], ~ [phone {line}] ~",
    "~ [phone {abroad}] ~ [phone {line}] ~",
    "~ [phone {line}] ~ [phone {abroad}]. ~",
    "~ {pay} [card {account}] ~",
    "~ {pay} {given} [card {account}]. ~",
    "~ [card {card}] ~ [card {account}] ~",
    "~ [card {account}] ~ {pay} [card {card}] ~",
    "~ [ip {host}] ~ [card {card}] ~ [email {site}.{last2}@{family}.com] ~",
    "~ [phone {abroad}] {Given} ~ [ip {host}] {Family} ~ {figure} ~",
    "~ {Given} {Family} ~ {Family} ~ {figure} ~",
    "~ {Given} {Family}, ~ {Given} {Family} ~ {Family} ~",
    "~ {Site} {Given} {Family} {Family} {Site} {Site} {Given} {Family} ~",
    "~ " + 20 * "{Given} " + "~",
    "~ {line} ~ {given}.{family} ~ {figure}. ~",
    "~ {account} ~ {given}{last2} ~ {site}.com ~",
    "~ {line} ~ {line} ~ {given}{last2} ~ {given}{last2} ~",
    "~ {account} ~ {account} ~ {given}.{family} ~ {Family} ~",
    "~ {item} {line} ~ {call} {figure} ~ {pay} {figure} ~ {title} {site} ~",
    "~ {item} {account} ~ {call} {Given} ~ {pay} {Family} ~",
    "~ {noun} {Given} ~ {noun} {Given} ~ {Given} ~ {noun} {Site}{Family} ~ {Site}{Family} ~",
    "~ {noun} {site} {Given} ~ {title} {site} {given} {Given} ~ {title} {site}. {Given} ~",
    "~ {call} {code} ~ {pay} {code} ~ {noun} {code} ~ {title} {site} {code} ~ {code} ~",
)
_TEMPLATE_PART_PATTERN = re.compile(r"\[(\w+) ([^]]+)]|(~)|[^[~]+")


class LabeledExample(NamedTuple):
    text: str
    spans: list[Span]


def generate_weak_examples(
    docs: DataFrame, num_examples: int = 2600, excerpt_chars: int = 400, seed: int = 0
) -> list[LabeledExample]:
    """Generate examples from up to ``num_examples`` excerpts of ``text``. ``docs`` may be empty."""
    excerpts_df = docs.select(sample_excerpt(sanitize_text(), excerpt_chars))
    return synthesize_examples(
        sample_distinct(excerpts_df, num_examples, seed), num_examples, seed
    )


def synthesize_examples(
    excerpts: list[str], num_examples: int, seed: int
) -> list[LabeledExample]:
    """Render the templates round-robin, each with filler words from a random excerpt."""
    rng = random.Random(seed)
    contexts = [words for words in map(str.split, excerpts) if len(words) > 1]
    contexts = contexts or [[_random_word(rng) for _ in range(50)] for _ in range(50)]
    return [
        _render_template(template, rng.choice(contexts), rng)
        for template in islice(cycle(_EXAMPLE_TEMPLATES), num_examples)
    ]


def _render_template(
    template: str, context_words: list[str], rng: random.Random
) -> LabeledExample:
    text = ""
    spans = []
    filler_words = islice(cycle(context_words), rng.randrange(len(context_words)), None)
    for match in _TEMPLATE_PART_PATTERN.finditer(
        template.format_map(_generate_slot_values(rng))
    ):
        kind, fragment, filler_marker = match.groups()
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(fragment)))
        if filler_marker:
            first, *rest = islice(filler_words, rng.randint(2, 12))
            # A capitalized word directly after a name would look like part of the name.
            follows_name = (
                spans and spans[-1].kind == "name" and spans[-1].end == len(text) - 1
            )
            fragment = " ".join([first.lower() if follows_name else first, *rest])
        text += fragment or match[0]
    return LabeledExample(text, spans + pattern_spans(text))


def _generate_slot_values(rng: random.Random) -> dict[str, str]:
    """Generate values for all slots, using the same person's name and trailing digits in each."""
    card_candidates = map(str, count(rng.randrange(4 * 10**15, 6 * 10**15)))
    slots = {name: _random_word(rng) for name in ("given", "family", "site")}
    slots |= {name.title(): word.title() for name, word in slots.items()}
    slots["card"] = next(filter(passes_luhn, card_candidates))
    slots |= {"last4": slots["card"][-4:], "last2": slots["card"][-2:]}
    for name, choices in _SLOT_CHOICES.items():
        value_template = rng.choice(choices.split("|")).format_map(slots)
        slots[name] = re.sub("#", lambda _: str(rng.randrange(10)), value_template)
    return slots


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(ascii_lowercase, k=rng.randint(4, 9)))
