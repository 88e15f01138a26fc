"""Find licence notices and licence texts by the Dice coefficient over word bigrams."""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib.resources import files

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatcost.llm.common import with_text_columns

# Licence paragraphs and usual notices, by SPDX identifier.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.", "Released under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ],
    "ISC": ["Released under the ISC License.", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "BSD": ["Released under the BSD License.", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0-1.0": ["Licensed under CC0 1.0.", "Released under CC0 1.0 Universal.", "This work is dedicated to the public domain under CC0 1.0 Universal.",
                "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.", "Licensed under the BSD 2-Clause License.", "Released under the Simplified BSD License."],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.", "Licensed under the BSD 3-Clause License.", "Released under the New BSD License.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License."],
    "OFL-1.1": ["This Font Software is licensed under the SIL Open Font License, Version 1.1."],
    "EPL-1.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"],
}
_CC_NAMES = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
             "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
# What texts call licences in headings and short notices.
_SHORT_NAMES = {"MIT": ["MIT"], "Apache-2.0": ["Apache 2.0", "Apache-2.0"], "ISC": ["ISC"], "BSD": ["BSD"], "BSD-2-Clause": ["BSD 2-Clause"], "BSD-3-Clause": ["BSD 3-Clause"],
                "MPL-2.0": ["MPL 2.0", "Mozilla Public 2.0"], "GPL-2.0": ["GPLv2", "GPL 2.0"], "GPL-3.0": ["GPLv3", "GPL 3.0"], "LGPL-3.0": ["LGPLv3", "LGPL 3.0"], "AGPL-3.0": ["AGPLv3", "AGPL 3.0"]}
_SHORT_NOTICES = ("{} License", "The {} License", "{} licensed", "{}-licensed", "License: {}", "Licensed under {}", "Licensed under the {} license", "This project is {} licensed", "This software is {} licensed",
                  "This project is licensed under the {} License - see the LICENSE file for details", "This project is licensed under the terms of the {} license")
_GNU_NAMES = {"GPL": ("", ("1", "2", "3")), "LGPL": ("Lesser ", ("2.1", "3")), "AGPL": ("Affero ", ("1", "3"))}


def all_notices() -> dict[str, list[str]]:
    """``TEMPLATES`` with the usual notices of every GNU, Creative Commons and Eclipse licence and version."""
    found = {name: list(texts) for name, texts in TEMPLATES.items()}
    starts = ("Licensed under", "Released under", "This work is licensed under", "This project is licensed under")
    gnu = [(kind, word, v) for kind, (word, versions) in _GNU_NAMES.items() for v in versions] + [("LGPL", "Library ", "2")]
    for kind, word, v in gnu:
        name = f"GNU {word}General Public License"
        found.setdefault(f"{kind}-{v if '.' in v else v + '.0'}", []).extend(
            [f"{s} the {n}" for s in starts for n in (f"{name}, version {v}.", f"{name} v{v}.", f"{name} v{v}.0.", f"{kind} v{v}.", f"{kind}v{v}.")]
            + [f"This {what} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation{end}"
               for what in ("program", "library") for end in (f", either version {v} of the License, or (at your option) any later version.", f", version {v} of the License.")])
    for code, name in _CC_NAMES.items():
        for v, place in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            names = {name, name.replace("NoDerivatives", "NoDerivs")}
            found.setdefault(f"CC-{code}-{v}", []).extend(
                [f"{s} CC {code} {v}." for s in starts] + [f"{s} {the} Creative Commons {n} {v} {where}License." for s in starts for the in ("a", "the") for n in sorted(names) for where in (place + " ", "")])
    for v in ("1.0", "2.0"):
        found[f"EPL-{v}"] += [f"{s} the Eclipse Public License{mark}{v}." for s in starts for mark in (", version ", " v", " ")]
    for name, spoken in _SHORT_NAMES.items():
        found.setdefault(name, []).extend(notice.format(n) for notice in _SHORT_NOTICES for n in spoken)
    found["MIT"].append("The MIT License (MIT)")
    found["Apache-2.0"] += ["Apache License, Version 2.0", "Apache License 2.0", "Apache License Version 2.0, January 2004"]
    for name, texts in found.items():
        ends = ("", "-only", "-or-later") if "GPL" in name else ("",)
        texts += [f"SPDX-License-Identifier: {name}{end}" for end in ends]
    return found


def full_texts() -> dict[str, str]:
    """Whole licences by SPDX identifier."""
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files("chatcost.llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt")}


# Licences that share nearly all of their text with another one name themselves.
_CC_TITLE = re.compile(r"Attribution((?:\s*-\s*(?:Non-?Commercial|Share\s?Alike|No\s?Deriv(?:ative)?s))*)\s+([1-4]\.[05])\b", re.I)
_AGPL_TITLE = "gnu affero general public license version 3 19 november"
_AGPL_ONLY = re.compile(r"GNU\s+AFFERO\s+GENERAL\s+PUBLIC\s+LICENSE\s+Version\s+3|Remote\s+Network\s+Interaction", re.I)


def own_name(name: str, text: str) -> str:
    """The licence that a whole text like licence ``name`` is, by the name it gives itself."""
    if name == "GPL-3.0" and _AGPL_ONLY.search(text):
        return "AGPL-3.0"
    if name.startswith("CC-BY") and (title := _CC_TITLE.search(text)):
        kinds = "".join(code for word, code in (("commercial", "-NC"), ("share", "-SA"), ("deriv", "-ND")) if word in title[1].lower())
        return f"CC-BY{kinds}-{title[2]}"
    return name


_WORD = re.compile(r"[^\W_]+")
_SEGMENT = re.compile(r"[^\n]+")
_SENTENCE = re.compile(r"\S.*?(?:[.!?:](?<!-Identifier:)(?=\s)|$)", re.S)
_PARAGRAPH = re.compile(r"\S.*?(?=\n[ \t\r]*\n|$)", re.S)


def bigrams(text: str) -> Counter:
    """Pairs of neighbouring words, in lower case and without punctuation, with their counts."""
    words = _WORD.findall(text.lower())
    return Counter(zip(words, words[1:]))


def dice(a: Counter, b: Counter) -> float:
    return 2 * (a & b).total() / max(a.total() + b.total(), 1)


class LicenceMatcher:
    """Notices and whole licences by size, and a filter for texts that can't match any of them."""

    def __init__(self, templates: dict[str, list[str]] | None = None, threshold: float = 0.8):
        self.threshold = threshold
        notices = all_notices() if templates is None else templates
        whole = full_texts() if templates is None else {}
        self.templates = [(b.total(), name, b) for name, texts in notices.items() for t in texts if (b := bigrams(t))]
        self.whole = [(b.total(), name, b) for name, text in whole.items() if (b := bigrams(text))]
        self.starts: dict[tuple[str, ...], list[tuple[int, tuple[str, ...]]]] = {}
        for name, text in whole.items():
            words = _WORD.findall(text.lower())
            # The date in a title tells it from a notice, which has the same name and version.
            titles = [words[:9 if words[0] == "gnu" else 7]] + [_AGPL_TITLE.split()] * (name == "GPL-3.0")
            for title in titles:
                self.starts.setdefault(tuple(title), []).append((len(words), tuple(words[-4:])))
        self.by_bigram: dict[tuple[str, str], list[tuple[int, int]]] = {}
        for i, (_, _, own) in enumerate(self.templates):
            for pair, n in own.items():
                self.by_bigram.setdefault(pair, []).append((i, n))
        needed = set()
        for size, _, own in self.templates + [w for w in self.whole if w[0] < 400]:
            # A match shares at least this many bigrams, so it has one of the others' number and one more.
            shared = math.ceil(threshold / (2 - threshold) * size - 1e-9)
            longest = sorted(own.elements(), key=lambda b: (-len(b[0] + b[1]), b))
            needed.update(longest[:size - shared + 1])
        # Long licences call themselves one throughout.
        self.filter = r"(?i)\b(?:" + "|".join([rf"{a}[^\p{{L}}\p{{N}}]+{b}" for a, b in sorted(needed)] + ["this[^\\p{L}\\p{N}]+(?:public[^\\p{L}\\p{N}]+)?(?:licen[cs]e|agreement)|affirmer|font[^\\p{L}\\p{N}]+software"] * bool(whole)) + ")"

    def _near(self, size: int) -> tuple[float, float]:
        """The sizes between which a part and a template can reach the threshold."""
        return size * self.threshold / (2 - self.threshold), size * (2 - self.threshold) / self.threshold

    def _whole_licences(self, text: str) -> list[tuple[bool, float, int, int, int, str]]:
        """The text as a whole, and parts that start like a licence, where they are like a whole licence."""
        places = [(m.start(), m.end()) for m in _WORD.finditer(text)]
        words = [text[a:b].lower() for a, b in places]
        parts = {(0, len(words))} if words else set()
        firsts = {s[0] for s in self.starts}
        for i, word in enumerate(words):
            if word in firsts:
                for size, last in self.starts.get(tuple(words[i:i + 7]), []) + self.starts.get(tuple(words[i:i + 9]), []):
                    low, high = self._near(size)
                    ends = [e for e in range(i + int(low), min(len(words), i + int(high)) + 1) if words[e - 1] == last[-1] and tuple(words[e - 4:e]) == last]
                    parts.add((i, min(ends, key=lambda e: abs(e - i - size), default=min(len(words), i + size))))
        found = []
        for first, end in parts:
            low, high = self._near(end - first - 1)
            near = [w for w in self.whole if low <= w[0] <= high]
            own = Counter(zip(words[first:end], words[first + 1:end])) if near else Counter()
            best = max(((dice(own, b), name) for _, name, b in near), default=(0, ""))
            if best[0] >= self.threshold:
                a, b = (0, len(text)) if end - first == len(words) else (places[first][0], places[end - 1][1])
                found.append((True, best[0], b - a, a, b, own_name(best[1], text[max(0, a - 200):b])))
        return found

    def match(self, text: str) -> list[tuple[str, int, int, float]]:
        """(licence, start, end, dice) of each sentence, line, paragraph or whole text that is like a notice, and of whole licences.

        Of overlapping parts a whole licence counts first, then the one with the highest coefficient, the longer one if equal.
        """
        spans = {(m.start(), m.end()) for kind in (_SENTENCE, _SEGMENT, _PARAGRAPH) for m in kind.finditer(text)} | {(0, len(text))}
        largest = self._near(max(size for size, _, _ in self.templates))[1]
        found = self._whole_licences(text) if self.whole else []
        for start, end in spans:
            part = bigrams(text[start:end])
            size = part.total()
            if not 0 < size <= largest:
                continue
            shared: Counter = Counter()
            for pair in part.keys() & self.by_bigram.keys():
                for i, n in self.by_bigram[pair]:
                    shared[i] += min(n, part[pair])
            best = max(((2 * n / (size + self.templates[i][0]), self.templates[i][1]) for i, n in shared.items()), default=(0, ""))
            if best[0] >= self.threshold:
                found.append((False, best[0], end - start, start, end, best[1]))
        kept: list[tuple[str, int, int, float]] = []
        for _, score, _, start, end, name in sorted(found, key=lambda f: (not f[0], -f[1], -f[2], f[3])):
            if all(end <= s or e <= start for _, s, e, _ in kept):
                kept.append((name, start, end, score))
        return sorted(kept, key=lambda k: k[1])


def scan_licenses(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row for each licence notice or paragraph in a whole text: doc_id, license, start, end, dice.

    Positions count characters. Null and empty texts and texts without a notice have no row. Repeated rows are searched each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(LicenceMatcher(threshold=threshold))
    names = ("license", "start", "end", "dice")
    kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("dice", pa.float64())]))

    def scan(texts):
        possible = pc.match_substring_regex(texts, shared.value.filter).to_pylist()
        return [pa.array([[dict(zip(names, m)) for m in shared.value.match(texts[i].as_py())] if p else [] for i, p in enumerate(possible)], kind)]

    found = with_text_columns(docs.select("doc_id", "text"), "found array<struct<license string, start long, end long, dice double>>", scan)
    return found.select("doc_id", F.explode("found").alias("f")).select("doc_id", "f.*")
