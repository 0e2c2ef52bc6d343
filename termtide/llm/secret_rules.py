"""Regular expression rules for secret detection."""

from __future__ import annotations

import hashlib
import json
from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class SecretRule:
    """A Java regular expression whose leftmost, non-overlapping matches are secrets.

    A match is dropped if its ``group`` is shorter than ``min_length``. The pattern must not match
    the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """A 63-bit digest of the rule, so that any change to it triggers a rescan of every blob."""
        digest = hashlib.sha256(json.dumps(astuple(self)).encode()).digest()
        return int.from_bytes(digest[:8]) >> 1


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+"
        r"(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"AIza[\w-]{35}"),
    SecretRule("stripe_key", r"sk_live_[A-Za-z0-9]{16,}"),
    SecretRule("bearer", r"Bearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES
