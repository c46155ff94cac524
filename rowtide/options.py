"""Parse settings from properties files and ``key=value`` arguments."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping

MASK = "****"

_SECRET_NAME = re.compile(r"password|passwd|pwd|secret|token", re.IGNORECASE)
# In a URL, a secret is either a parameter value (optionally in braces) or follows the username.
_SECRET_PARAMETER = re.compile(
    rf"((?:{_SECRET_NAME.pattern})\s*=\s*)" r"(?:\{(?:[^}]|\}\})*\}|[^;&]*)",
    re.IGNORECASE,
)
_SECRET_AFTER_USER = re.compile(r"(//[^/:@;]+:|:[^/:@;]+/)[^/@;]*(?=@)")

# A key ends at the first unescaped whitespace, "=" or ":".
_PROPERTY = re.compile(r"((?:\\.|[^\\\s=:])*)\s*[=:]?\s*(.*)")
_ESCAPE = re.compile(r"\\(?:u([0-9a-fA-F]{4})|(.))")
_CONTROL_CHARACTERS = {"t": "\t", "n": "\n", "r": "\r", "f": "\f"}


class Options(Mapping[str, str]):
    """Settings with case-insensitive names. Secrets are masked in ``repr``."""

    def __init__(self, settings: Mapping[str, str] | None = None) -> None:
        self._entries = {
            name.lower(): (name, value) for name, value in (settings or {}).items()
        }

    def __getitem__(self, name: str) -> str:
        return self._entries[name.lower()][1]

    def __iter__(self) -> Iterator[str]:
        return (name for name, _ in self._entries.values())

    def __len__(self) -> int:
        return len(self._entries)

    def __or__(self, overrides: Mapping[str, str]) -> Options:
        merged = Options()
        merged._entries = self._entries | Options(overrides)._entries
        return merged

    def __repr__(self) -> str:
        return f"Options({ {name: _mask_secrets(name, value) for name, value in self.items()} })"

    def require(self, name: str) -> str:
        if not self.get(name):
            raise ValueError(f"the option {name} is required")
        return self[name]

    def names(self, name: str) -> list[str]:
        """Parse a required option as a comma-separated list."""
        return [item.strip() for item in self.require(name).split(",")]

    def choice[T](self, name: str, choices: Mapping[str, T], default: T) -> T:
        """Look up the option's value in ``choices``, ignoring case."""
        normalized = {text.lower(): value for text, value in choices.items()}
        text = self.get(name, "").strip().lower()
        if text and text not in normalized:
            raise ValueError(
                f"the option {name} must be one of: {', '.join(normalized)}"
            )
        return normalized.get(text, default)

    def flag(self, name: str, default: bool = False) -> bool:
        return self.choice(name, {"true": True, "false": False}, default)

    def split_secrets(self) -> tuple[dict[str, str], dict[str, str]]:
        """Split the settings into those that are safe to persist and those containing secrets."""
        secrets = {
            name: value
            for name, value in self.items()
            if _mask_secrets(name, value) != value
        }
        return {
            name: value for name, value in self.items() if name not in secrets
        }, secrets

    def for_table(self, table: str, all_tables: Iterable[str] = ()) -> Options:
        """Resolve the settings for one table, excluding those scoped to others in ``all_tables``.

        ``<table>.<name>`` overrides ``<name>``. A blank value means unset, so a table can disable
        a global setting.
        """
        prefix = f"{table.lower()}."
        prefixes = (prefix, *[f"{other.lower()}." for other in all_tables])
        defaults = {
            name: self[name] for name in self if not name.lower().startswith(prefixes)
        }
        overrides = {
            name[len(prefix) :]: self[name]
            for name in self
            if name.lower().startswith(prefix)
        }
        merged = Options(defaults) | overrides
        return Options({name: value for name, value in merged.items() if value.strip()})


def _mask_secrets(name: str, value: str) -> str:
    if _SECRET_NAME.search(name):
        return MASK
    for pattern in (_SECRET_PARAMETER, _SECRET_AFTER_USER):
        value = pattern.sub(rf"\1{MASK}", value)
    return value


def parse_arguments(arguments: Iterable[str]) -> dict[str, str]:
    """Parse ``key=value`` arguments. Values may contain ``=``, as JDBC URLs do."""
    settings = {}
    for position, argument in enumerate(arguments, start=1):
        name, separator, value = argument.partition("=")
        if not name or not separator:
            raise ValueError(f"argument {position} isn't of the form key=value")
        settings[name] = value
    return settings


def parse_properties(text: str) -> dict[str, str]:
    """Parse the contents of a Java properties file."""
    settings = {}
    lines = (line.lstrip() for line in text.splitlines())
    for line in lines:
        if not line or line.startswith(("#", "!")):
            continue
        while (len(line) - len(line.rstrip("\\"))) % 2:
            line = line[:-1] + next(lines, "")
        name, value = _PROPERTY.fullmatch(line).groups()
        settings[_unescape(name)] = _unescape(value)
    return settings


def format_properties(settings: Mapping[str, str]) -> str:
    """Serialize settings as Java properties; the inverse of :func:`parse_properties`."""
    return "".join(
        f"{_escape(name)}={_escape(value)}\n" for name, value in settings.items()
    )


def _escape(text: str) -> str:
    escaped = re.sub(r"[\\=:#!]", r"\\\g<0>", text)
    return re.sub(r"\s", lambda match: f"\\u{ord(match[0]):04x}", escaped)


def _unescape(text: str) -> str:
    def decode_escape(match: re.Match) -> str:
        hex_code, char = match.groups()
        return (
            chr(int(hex_code, 16)) if hex_code else _CONTROL_CHARACTERS.get(char, char)
        )

    return _ESCAPE.sub(decode_escape, text)
