"""Pure-Python reference for the default decontamination rules. Checks every window at every offset."""

import re
from collections import Counter, defaultdict

from flaretag.llm.templates import FUNCTION_WORDS, NUMBER_WORDS, UNITS

TOKEN_PATTERN = r"[A-Za-z]+|[0-9]+(?:[.,][0-9]+)*|[%河流]"


def wording(text):
    return tuple(re.findall(TOKEN_PATTERN, text.lower()))


def extract_template(text):
    """Return the tokens with names, numbers and units replaced by slots, and the value at each position."""
    tokens, values, name_end = [], [], None
    for match in re.finditer(TOKEN_PATTERN, text):
        word = match[0].lower()
        if (
            re.match("[A-Z][a-z]", match[0])
            and word not in FUNCTION_WORDS + NUMBER_WORDS
        ):
            if name_end is not None and text[name_end : match.start()] == " ":
                del tokens[-1], values[-1]
            token, name_end = "<name>", match.end()
        else:
            token = (
                "<number>"
                if word[0].isdigit() or word in NUMBER_WORDS
                else "<unit>" if word in UNITS else word
            )
        tokens.append(token)
        values.append(word)
    return tuple(tokens), tuple(values)


def find_spans(tokens, min_weight):
    def span_weight(start, end):
        return sum(
            0 if token[0] == "<" else 1 if token in FUNCTION_WORDS else 2
            for token in tokens[start:end]
        )

    spans = set()
    for start in range(
        max(len(tokens) - 7, 1) if span_weight(0, len(tokens)) >= min_weight else 0
    ):
        end = min(start + 8, len(tokens))
        while span_weight(start, end) < min_weight:
            start, end = (start, end + 1) if end < len(tokens) else (start - 1, end)
        spans.add((start, end))
    return spans


def build_item_forms(items):
    for item_id, text in enumerate(items):
        words = wording(text)
        if words and words not in map(wording, items[:item_id]):
            is_short = count_words(words) < 3 or re.fullmatch(r"[0-9\s]*", text)
            requires_full_match = is_short and len("".join(words)) < 16
            forms = [(words, words), extract_template(text)]
            forms += [extract_template(text.lower())] * (
                tuple(re.findall(TOKEN_PATTERN, text)) != words
            )
            for form_no, (tokens, values) in enumerate(forms):
                if form_no == 0 or tokens != words:
                    yield item_id, form_no, tokens, values, find_spans(
                        tokens, 6 if form_no else 1
                    ), requires_full_match


def count_words(tokens):
    return sum(0.5 if token in "河流" else 1 for token in tokens)


def is_consistent(substitutions):
    names = [replacement for slot, _, replacement in substitutions if slot == "<name>"]
    return len({sub[:2] for sub in substitutions}) == len(substitutions) and len(
        set(names)
    ) == len(names)


def reference_matches(items, texts):
    """Return (text index, item index, coverage, whether parameters changed) for each item found in each text."""
    item_forms = list(build_item_forms(items))
    matches = defaultdict(list)
    seen_signatures = set()
    ngram_counts = Counter(
        (form_no, tokens[start:end])
        for _, form_no, tokens, _, spans, _ in item_forms
        for start, end in spans
    )
    forms_by_text = [[(wording(text),) * 2, extract_template(text)] for text in texts]
    for item_id, form_no, tokens, values, spans, requires_full_match in item_forms:
        boilerplate = {
            pos
            for start, end in spans
            if ngram_counts[form_no, tokens[start:end]] > 3
            for pos in range(start, end)
        }
        min_covered = min(
            13 * len(tokens) / count_words(tokens),
            0.8 * (len(tokens) - len(boilerplate)),
        )
        windows = {
            (start, end, min_covered)
            for start, end in spans
            if set(range(start, end)) - boilerplate
        }
        slot_values = [value for token, value in zip(tokens, values) if token[0] == "<"]
        signature = form_no > 0, tokens, tuple(map(slot_values.index, slot_values))
        if boilerplate and signature not in seen_signatures:
            seen_signatures.add(signature)
            windows.add((0, len(tokens), 0))
        for text_no, text_forms in enumerate(forms_by_text):
            (text_tokens, text_values), covered, thresholds, is_changed = (
                text_forms[form_no > 0],
                set(),
                [],
                False,
            )
            for offset in range(-len(tokens), len(text_tokens)):
                hits = [
                    (start, end, threshold)
                    for start, end, threshold in windows
                    if start + offset >= 0
                    and text_tokens[start + offset : end + offset] == tokens[start:end]
                    if not requires_full_match or end - start == len(text_tokens)
                ]
                positions = {pos for start, end, _ in hits for pos in range(start, end)}
                substitutions = {
                    (tokens[pos], values[pos], text_values[pos + offset])
                    for pos in positions
                    if tokens[pos][0] == "<"
                }
                if is_consistent(substitutions):
                    covered |= positions
                    thresholds += [threshold for _, _, threshold in hits]
                    is_changed |= any(
                        original != replacement
                        for _, original, replacement in substitutions
                    )
            if thresholds and len(covered - boilerplate) >= min(thresholds):
                matches[text_no, item_id].append(
                    (-len(covered) / len(tokens), is_changed)
                )
    return [
        (*pair, -min(candidates)[0], min(candidates)[1])
        for pair, candidates in matches.items()
    ]
