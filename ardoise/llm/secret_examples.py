"""Synthetic labelled findings for training the secret scanner until reviewed findings are available.

All credentials are randomly generated and grant no access. Each is embedded in a realistic line and mixed with benign
strings that match the same rules: hashes, ids, placeholders, config references, long identifiers and embedded images.
"""

import base64
import string
import uuid
from collections.abc import Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ardoise.llm.secret_candidates import find_candidates

# Common words in placeholders and config keys.
CODE_WORDS = (
    "access account admin api change client config database default dummy enter env environ example fake get here "
    "insert key name none null password placeholder redacted replace request required sample secret service "
    "settings string test todo token user value your"
).split()

_SECRET_NAMES = "access_key access_token api_key apiKey auth client_secret db_password passwd password secret token"
_HARMLESS_NAMES = "cache_key checksum commit digest etag hash id integrity md5 public_key request_id revision sha256"
_ASSIGNMENTS = (
    '{} = "{}"',
    "{}={}",
    "{}: {}",
    '"{}": "{}",',
    "export {}='{}'",
    "{} = {}",
)
_PREFIXES = ("AIza", "ghp_", "gho_", "glpat-", "sk_live_", "sk-", "xoxb-")
_KEY_LABELS = (
    "PRIVATE KEY",
    "RSA PRIVATE KEY",
    "OPENSSH PRIVATE KEY",
    "PGP PRIVATE KEY BLOCK",
)
_PRODUCTION_PATHS = (
    ".env",
    "config/production.yml",
    "deploy/values.yaml",
    "app/settings.py",
)
_HARMLESS_PATHS = (
    "README.md",
    "docs/setup.md",
    "tests/fixtures.json",
    "package-lock.json",
)
_BASE62 = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"


def generate_findings(
    spark: SparkSession, vocabulary: Sequence[str], n_lines: int = 6000, seed: int = 0
) -> DataFrame:
    """Return labelled findings from `n_lines` synthetic lines padded from `vocabulary`; about half are secrets."""
    generator = _LineGenerator(Random(seed), sorted(vocabulary) or CODE_WORDS)
    texts, paths, secrets = zip(
        *(generator.line(leaks=i % 2 == 0) for i in range(n_lines))
    )
    rows = [
        candidate.finding._asdict()
        | {"is_secret": candidate.finding.value in secrets[candidate.row]}
        for candidate in find_candidates(pa.array(texts), pa.array(paths))
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


class _LineGenerator:
    def __init__(self, rng: Random, vocabulary: Sequence[str]):
        self._random = rng
        self._prose = vocabulary
        self._pick = rng.choice

    def line(self, leaks: bool) -> tuple[str, str, str]:
        """Generate a (text, path, secret) tuple. The secret is empty unless `leaks` is true."""
        secret, statement = self._leak() if leaks else ("", self._harmless())
        neutral_paths = [
            "",
            self._pick(self._prose),
            f"src/{self._pick(self._prose)}.py",
        ]
        path = self._pick(
            [
                *neutral_paths * 4,
                *_PRODUCTION_PATHS,
                *_HARMLESS_PATHS,
                *(_PRODUCTION_PATHS if leaks else _HARMLESS_PATHS),
            ]
        )
        before, after = (
            " ".join(self._random.choices(self._prose, k=self._random.randrange(6)))
            for _ in range(2)
        )
        if leaks and self._random.random() < 0.2:
            # Teach the model that a nearby benign keyword does not rule out a secret.
            before += " " + self._pick(_HARMLESS_NAMES.split())
        return self._pick(" \n").join([before, statement, after]), path, secret

    def _drawn(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._random.choices(
                alphabet, k=self._random.randint(min_length, max_length)
            )
        )

    def _assigned(self, names: str, value: str) -> str:
        name = self._pick(names.split())
        return self._pick(_ASSIGNMENTS).format(
            self._pick([name, name, name.upper()]), value
        )

    def _random_string(self, min_length: int) -> str:
        alphabet = self._pick(
            [_HEX, _HEX, _HEX.upper(), _BASE62, _BASE62 + "+/", _BASE62 + "-_", ""]
        )
        return (
            self._drawn(alphabet, min_length, 64)
            if alphabet
            else str(uuid.UUID(int=self._random.getrandbits(128)))
        )

    def _leak(self) -> tuple[str, str]:
        secret_type = self._pick(
            ["assigned"] * 4
            + ["password"] * 2
            + ["provider"] * 3
            + ["bearer", "url", "private"]
        )
        if secret_type == "assigned":
            value = self._random_string(12)
            return value, self._assigned(_SECRET_NAMES, value)
        if secret_type == "provider":
            claims = (
                f'{{"{name}":"{self._drawn(_BASE62, 5, 30)}"}}'.encode()
                for name in ("alg", "sub")
            )
            jwt_prefix = "".join(
                base64.urlsafe_b64encode(claim).decode().rstrip("=") + "."
                for claim in claims
            )
            access_key_id = self._pick(["AKIA", "ASIA"]) + self._drawn(
                string.ascii_uppercase + "234567", 16, 16
            )
            value = self._pick(
                [
                    access_key_id,
                    self._pick([*_PREFIXES, jwt_prefix]) + self._drawn(_BASE62, 20, 48),
                ]
            )
            return value, self._pick(
                [value, value, self._assigned(_SECRET_NAMES, value)]
            )
        if secret_type == "bearer":
            value = self._random_string(24)
            return value, f"Authorization: Bearer {value}"
        if secret_type == "private":
            return self._private_key()
        weak_password = (
            self._pick(self._prose).capitalize()
            + self._drawn(string.digits, 3, 4)
            + self._pick("!#$%")
        )
        value = self._pick(
            [
                weak_password,
                self._drawn(_BASE62 + "!#%*", 8, 20),
                self._drawn(_BASE62, 8, 20),
            ]
        )
        return value, (
            f"postgres://app:{value}@db/main"
            if secret_type == "url"
            else self._assigned(_SECRET_NAMES, value)
        )

    def _private_key(self) -> tuple[str, str]:
        label = self._pick(_KEY_LABELS)
        newline = self._pick(["\n", "\n", "\r\n", "\\n"])
        encryption_headers = [
            "Proc-Type: 4,ENCRYPTED",
            f"DEK-Info: AES-128-CBC,{self._drawn(_HEX.upper(), 32, 32)}",
            "",
        ]
        headers = self._pick(
            [[], [], encryption_headers, [f"Comment: {self._pick(self._prose)}", ""]]
        )
        value = newline.join(
            self._drawn(_BASE62 + "+/", 64, 64)
            for _ in range(self._random.randint(1, 6))
        )
        return value, newline.join(
            [f"-----BEGIN {label}-----", *headers, value, f"-----END {label}-----"]
        )

    def _harmless(self) -> str:
        words = self._random.choices(
            self._pick([CODE_WORDS, self._prose]), k=self._random.randint(2, 5)
        )
        name = self._pick(
            [
                "_".join(words),
                "-".join(words),
                "_".join(words).upper(),
                "".join(map(str.title, words)),
            ]
        )
        reference = self._pick(
            ["<{}>", "${{{}}}", "${}", "settings.{}", "os.environ[{}]", "[{}]", "{}()"]
        ).format(name)
        placeholder = self._pick(
            [
                self._drawn(self._pick("xX*0."), 16, 32),
                "1234567890abcdef",
                string.ascii_lowercase,
            ]
        )
        return self._pick(
            [
                self._assigned(_HARMLESS_NAMES, self._random_string(20)),
                f"{self._pick(_HARMLESS_NAMES.split())} {self._random_string(20)}",
                self._pick(
                    [self._random_string(20), self._drawn(string.digits, 20, 30)]
                ),
                self._assigned(
                    _SECRET_NAMES, self._pick([name, words[0] + words[1], words[0]])
                ),
                self._assigned(_SECRET_NAMES, reference),
                self._assigned(
                    _SECRET_NAMES, placeholder[: self._random.randint(6, 32)]
                ),
                self._pick(
                    [self._pick(_PREFIXES) + placeholder, "AKIA" + placeholder.upper()]
                ),
                f"postgres://app:{self._pick([reference, words[0], 'password'])}@db/main",
                self._pick(
                    [
                        name,
                        f"https://example.org/{'/'.join(words)}/{self._drawn(_HEX, 0, 12)}",
                    ]
                ),
                self._bulk(),
            ]
        )

    def _bulk(self) -> str:
        """Generate a benign string as long as a key or longer, so the model cannot rely on length alone."""
        image_uri = "data:image/png;base64," + self._drawn(_BASE62 + "+/", 70, 600)
        pattern = self._drawn(_BASE62 + "-_+/" * 4, 2, 8) * self._random.randint(
            12, 100
        )
        return self._pick(
            [
                image_uri,
                pattern,
                self._assigned(_HARMLESS_NAMES, self._drawn(_HEX, 96, 128)),
            ]
        )
