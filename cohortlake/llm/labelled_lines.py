"""A small labelled table of invented lines, from which the personal-data field learns.

Words, numbers and keys are drawn at random, so no line holds data of a real person. Formats cover more than
the patterns do, and look-alikes that are no personal data.
"""

from __future__ import annotations

import random
import string

from pyspark.sql import DataFrame, SparkSession

#: Ways of writing each kind; # stands for a digit, N for a number up to 255, w for a word.
FORMATS = {
    "email": ["w@w.com", "w.w@w.org", "w##@w#.w.net", "w_w@w-w.de"],
    "ip": ["N.N.N.N", "N.N.N.N", "N.N.N.N:80##"],
    "card": ["#### #### #### ####", "####-####-####-####", "################", "####.####.####.####", "#### ###### #####"],
    "phone": [
        "+# (###) ###-####", "+## ## ### ## ##", "(###) ###-####", "###-###-####", "### ### ####", "###.###.####",
        "00## ## #######", "0### ### ## ##", "+##-###-######",
    ],
    "": [
        "####-##-##", "##/##/####", "##.##.####", "##:##", "$##.##", "#.#", "#.#.#", "v#.##", "####", "##", "#", "##%",
        "#,###,###", "978-#-##-######-#", "###-###", "w#", "#######", "##-##-##", "#####-####",
    ],
}
#: Words that stand before data of a kind, if any does.
CUES = {
    "email": ["mail", "contact:", "write to"],
    "ip": ["from", "host", "address"],
    "card": ["card", "paid with", "visa"],
    "phone": ["call", "tel.", "phone:", "fax", "mobile"],
    "secret": ["token =", "key =", "key:", "secret =", "password =", "token:", "api_key ="],
    "": ["on", "version", "page", "no.", "about"],
}
#: Words before long keys that are no secrets, such as checksums.
OPEN_KEYS = ["commit", "sha1", "md5:", "revision", "checksum =", "id"]


def _written(draw: random.Random, pattern: str) -> str:
    fill = {
        "#": lambda: draw.choice(string.digits),
        "N": lambda: str(draw.randrange(256)),
        "w": lambda: _word(draw),
    }
    return "".join(fill[c]() if c in fill else c for c in pattern)


def _word(draw: random.Random) -> str:
    return "".join(draw.choices(string.ascii_lowercase, k=draw.randint(2, 9)))


def labelled_line(draw: random.Random) -> tuple[str, list[tuple[int, int, str]]]:
    """A line of invented words with up to three numbers, addresses or keys, and the spans of those that are personal."""
    text, spans = "", []
    for _ in range(draw.randint(1, 3)):
        text += "".join(_word(draw) + draw.choice([" ", " ", " ", ", ", ". "]) for _ in range(draw.randint(1, 5)))
        kind = draw.choice([*CUES, "", "open key"])
        if kind in ("secret", "open key"):
            letters = draw.choice(["0123456789abcdef", string.ascii_letters + string.digits])
            found = "".join(draw.choices(letters, k=draw.choice([24, 32, 40, 48, 64])))
            cue, quote = draw.choice(CUES[kind] if kind == "secret" else OPEN_KEYS) + " ", draw.choice(['"', "'", ""])
        else:
            found = _written(draw, draw.choice(FORMATS[kind]))
            cue, quote = draw.choice([f"{draw.choice(CUES[kind])} ", "", ""]), ""
        text += cue + quote
        if kind not in ("", "open key"):
            spans.append((len(text), len(text) + len(found), kind))
        text += found + quote + draw.choice([" ", " ", ", ", ". ", "!! "])
    return text + _word(draw), spans


def labelled_lines(spark: SparkSession, lines: int, seed: int = 1) -> DataFrame:
    """(text, spans) of so many lines, the same for the same seed."""
    draw = random.Random(seed)
    return spark.createDataFrame(
        [labelled_line(draw) for _ in range(lines)], "text string, spans array<struct<start:int,end:int,kind:string>>"
    )
