"""Synthetic training data for the secret scanner, covering formats that a corpus's own findings may lack.

All values are randomly generated, so none is a real credential.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Sequence
from random import Random

from auditcast.llm.char_network import Snippet

LETTERS_AND_DIGITS = string.ascii_letters + string.digits
# Publicly documented prefixes of access tokens.
TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "xoxb-",
    "sk_live_",
    "sk-",
    "AIza",
    "npm_",
    "hf_",
    "SG.",
    "eyJ",
)
KEY_ALPHABETS = (
    LETTERS_AND_DIGITS,
    LETTERS_AND_DIGITS + "+/",
    LETTERS_AND_DIGITS + "-_",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    "0123456789ABCDEF",
)
# (prefix, suffix) pairs that surround a credential or a placeholder.
CUES = (
    ("pwd=", ""),
    ("password: ", ""),
    ('password = "', '"'),
    ("passphrase: '", "'"),
    ("DB_PASS=", ""),
    ('"private_key": "', '",'),
    ("access_key = ", ""),
    ("SECRET_KEY=", ""),
    ("credentials: ", ""),
    ("auth=", ""),
    ("the password is ", ""),
    ("Authorization: Bearer ", ""),
    ("postgres://admin:", "@db.host"),
)
PLACEHOLDERS = (
    "${%s}",
    "<%s>",
    "{{%s}}",
    "your_%s_here",
    "$%s",
    "os.environ[%s]",
    "config.%s",
    "get_%s()",
    "%s",
)
WORDS = """
    account backup build cache client config default example export factory handler image index manager module
    number object option output parser report request required result service session string summer table update value
""".split()


def generate_synthetic_findings(
    contexts: Sequence[Snippet], count: int, seed: int
) -> list[tuple[str, str, str, bool]]:
    """Generate ``count`` rows of ``before, value, after, is_secret``, half of which are secrets.

    Both classes use the same mix of ``contexts`` and filler text, so the context does not leak the label.
    """
    rng, findings = Random(seed), []
    for i in range(count):
        is_secret = i % 2 == 0
        has_cue = rng.random() < 0.4
        if contexts and rng.random() < 0.5:
            before, _, after = rng.choice(contexts)
        else:
            before, after = (
                " ".join(rng.choices(WORDS, k=rng.randint(0, 4))) for _ in range(2)
            )
        prefix, suffix = rng.choice(CUES) if has_cue else ("", "")
        value = (
            _generate_secret(rng, has_cue)
            if is_secret
            else _generate_hard_negative(rng, has_cue)
        )
        findings.append(
            (
                f"{before} {prefix}".lstrip(),
                value,
                f"{suffix} {after}".rstrip(),
                is_secret,
            )
        )
    return findings


def _draw(rng: Random, alphabet: str, min_length: int, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _generate_secret(rng: Random, has_cue: bool) -> str:
    keys = [
        rng.choice(TOKEN_PREFIXES) + _draw(rng, rng.choice(KEY_ALPHABETS), 20, 44),
        _draw(rng, rng.choice(KEY_ALPHABETS), 20, 64) + rng.choice(["", "", "=", "=="]),
        ".".join(
            "eyJ" + _draw(rng, LETTERS_AND_DIGITS + "-_", 16, 40) for _ in range(3)
        ),
    ]
    passwords = [
        _draw(rng, LETTERS_AND_DIGITS + "!@#%^&*", 8, 20),
        _draw(rng, string.ascii_lowercase + string.digits, 10, 20),
        rng.choice(WORDS).title()
        + rng.choice(["", *"!@#"])
        + _draw(rng, string.digits, 2, 4),
    ]
    return rng.choice(keys + passwords if has_cue else keys)


def _generate_hard_negative(rng: Random, has_cue: bool) -> str:
    def generate_word() -> str:
        syllables = (
            rng.choice("bcdfghklmnprstvw") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )
        return rng.choice(
            [rng.choice(WORDS), "".join(syllables) + rng.choice(["", *"dnrst"])]
        )

    words = [generate_word() for _ in range(rng.randint(3, 5))]
    number = _draw(rng, string.digits, 1, 4)
    if has_cue and rng.random() < 0.8:
        name = "_".join(words[: rng.randint(1, 2)])
        return rng.choice(
            [
                *(template % name for template in PLACEHOLDERS),
                f"${name.upper()}",
                "x" * len(name),
            ]
        )
    date = f"{rng.randint(1990, 2030)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}"
    return rng.choice(
        [
            words[0] + "".join(map(str.title, words[1:])) + rng.choice(["", number]),
            "".join(map(str.title, words)),
            rng.choice("_-.").join(rng.sample([*words, number], len(words) + 1)),
            "_".join([*words, number]).upper(),
            f"/{'/'.join(words)}{number}.{rng.choice(['html', 'png', 'py', 'txt'])}",
            f"//www.{words[0]}.com/{words[1]}/{number}/{words[2]}",
            f"{words[0]}{number}.{words[1]}.{rng.choice(['com', 'net', 'org'])}",
            f"{words[0]}-{'.'.join(number)}-rc1.x86_64.tar.gz",
            f"{words[0]}_{date}T{rng.randint(10, 23)}",
            str(uuid.UUID(int=rng.getrandbits(128), version=4)),
        ]
    )
