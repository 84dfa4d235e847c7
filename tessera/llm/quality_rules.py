"""Line-first cleaning of documents.

Every line is judged by three rules: punctuation, navigation and
boilerplate. A sentence that is wrapped over several lines counts as one. Lines that fail are taken out. A document is then rejected if the
failed lines held too much of its text. Two rules for whole documents come
first: a minimum number of words, and a limit on text that repeats itself.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import regex
from pyspark.sql import DataFrame

from tessera.llm.rows import measure_texts, rewrite_texts

SYMBOLS = "#*$%&|<>"
#: What ends or parts sentences, in any script. A paragraph of prose holds at least one.
SENTENCE_MARK = regex.compile(r"[\p{Sentence_Terminal}:;…]")
#: Signs of legal notices and contact lines in any language: a claim with its year or owner, a licence, an address.
NOTICE = re.compile(r"[©®]|\(c\) *\d{4}|\bcc[ -](?:by|0)\b", re.IGNORECASE)
ADDRESS = re.compile(r"(?:https?://|www\.)\S+|\S+@\S+\.\w+", re.IGNORECASE)
#: Wording of notices, site furniture and placeholders by language, lower case. More languages may be given.
BOILERPLATE = {
    "en": ("all rights reserved", "licensed under", "terms of use", "terms of service", "privacy policy", "cookie policy",
           "uses cookies", "enable javascript", "sign up for our newsletter", "click here to"),
    "de": ("alle rechte vorbehalten", "lizenziert unter", "nutzungsbedingungen", "datenschutzerklärung", "verwendet cookies"),
    "fr": ("tous droits réservés", "sous licence", "conditions d'utilisation", "politique de confidentialité", "utilise des cookies"),
    "es": ("todos los derechos reservados", "bajo licencia", "condiciones de uso", "política de privacidad", "utiliza cookies"),
    "la": ("lorem ipsum",),
}
SHOUT = re.compile(r"[!?]{2,}")
SEPARATOR = re.compile(r"\s[|»>•·/]+(?=\s|$)")
BLANKS = " \t\n\v\f\r"


@dataclass(frozen=True)
class Rules:
    """Limits of the rules; the defaults are the production values."""

    min_words: int = 50
    #: Highest percent of words inside three-word runs that occur twice or more.
    max_repeat_percent: int = 50
    #: Lines with fewer words may lack any sentence mark, as headings do.
    min_prose_words: int = 8
    #: Highest share of symbols, repeated marks or separators per word of a line.
    max_marks_per_word: float = 0.25
    #: Longest line, in characters, that may have been wrapped.
    max_wrap: int = 120
    #: A notice has no more words than this.
    max_notice_words: int = 30
    phrases: tuple[str, ...] = tuple(phrase for known in BOILERPLATE.values() for phrase in known)
    #: Highest share of a document's word characters that may go with failed lines.
    max_lost: float = 0.3


RULES = Rules()


def _fault(line: str, rules: Rules) -> str | None:
    words = len(line.encode("utf-8", "replace").split())
    if not words:
        return None
    if len(SEPARATOR.findall(line)) > rules.max_marks_per_word * words:
        return "navigation"
    if sum(map(line.count, SYMBOLS)) + len(SHOUT.findall(line)) > rules.max_marks_per_word * words:
        return "punctuation"
    if words <= rules.max_notice_words:
        low, addresses = line.lower(), len(ADDRESS.findall(line))
        if NOTICE.search(line) or any(phrase in low for phrase in rules.phrases) or addresses and 4 * addresses >= words:
            return "boilerplate"
    return "unfinished" if words >= rules.min_prose_words and not SENTENCE_MARK.search(line) else None


def line_faults(lines: list[str], rules: Rules = RULES) -> list[str | None]:
    """The rule that each line fails ("punctuation", "navigation", "boilerplate"), or None.

    Prose may be wrapped, so a line without any sentence mark is judged with the lines that it runs on
    into: those whose first word had no more room on the line before.
    """
    faults = [_fault(line, rules) for line in lines]
    if "unfinished" not in faults:
        return faults
    stop = 0
    for filled, block in itertools.groupby(lines, key=lambda line: bool(line.strip())):
        start, stop = stop, stop + len(list(block))
        if not filled or "unfinished" not in faults[start:stop]:
            continue
        width = max(map(len, lines[start:stop]))
        first = start  # of the lines that run on into each other
        for i in range(start, stop):
            if (i + 1 < stop and width <= rules.max_wrap and not SENTENCE_MARK.match(lines[i].rstrip()[-1])
                    and len(lines[i]) + 1 + len(lines[i + 1].split(None, 1)[0]) > width):
                continue
            ends = any(map(SENTENCE_MARK.search, lines[first:i + 1]))
            faults[first:i + 1] = [(None if ends else "punctuation") if fault == "unfinished" else fault for fault in faults[first:i + 1]]
            first = i + 1
    return faults


def repeated_words(words: list) -> int:
    """Words inside a three-word window that is found twice or more, its first occurrence included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    total = end = 0
    for i, window in enumerate(windows):
        if seen[window] > 1:
            total += i + 3 - max(i, end)
            end = i + 3
    return total


def judge(text: str, rules: Rules = RULES) -> tuple:
    """The figures of one text, both verdicts and the text without its failed lines."""
    words = text.encode("utf-8", "replace").split()  # splits bytes at ASCII white space only
    word_chars = len(text) - sum(map(text.count, BLANKS))
    seen, n_dup, kept, lost = set(), 0, [], 0
    lines = text.split("\n")
    for line, fault in zip(lines, line_faults(lines, rules)):
        size = len(line) - sum(map(line.count, BLANKS))
        if size:
            n_dup += line in seen
            seen.add(line)
            if fault:
                lost += size
                continue
        kept.append(line)
    n_repeat = repeated_words(words)
    failed = len(words) < rules.min_words or 100 * n_repeat > rules.max_repeat_percent * len(words)
    fine = not failed and lost <= rules.max_lost * word_chars
    return (len(words), word_chars, sum(map(text.count, SYMBOLS)), n_dup, n_repeat, failed, fine, lost,
            "\n".join(kept))


def quality_report(docs: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Figures and verdicts per document: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, lost_chars.

    ``base_failed`` is the verdict of the two whole-document rules, ``kept``
    the final one. A null or empty text has no words and fails. Repeated rows
    are judged one by one. One pass, no shuffle.
    """
    return measure_texts(docs, lambda texts: (judge(text, rules)[:-1] for text in texts),
                         "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                         "base_failed boolean, kept boolean, lost_chars long")


def clean_documents(docs: DataFrame, rules: Rules = RULES) -> DataFrame:
    """The accepted documents, all columns, with the failed lines taken out of ``text``."""
    def rewrite(texts: list[str]) -> Iterator[str | None]:
        for found in (judge(text, rules) for text in texts):
            yield found[-1] if found[6] else None

    return rewrite_texts(docs, rewrite)
