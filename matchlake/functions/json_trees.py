"""Diff two versions of a JSON value at the leaf level, to any depth."""

import json

from matchlake.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def changed_leaves(
    root: str, old_text: str, new_text: str
) -> list[tuple[str, str | None, str | None]]:
    """Return (path, old value, new value) for each string, number or boolean that differs when compared as text."""
    old_leaves = _flatten_leaves(root, old_text)
    new_leaves = _flatten_leaves(root, new_text)
    changed_paths = sorted(
        {path for path, _ in old_leaves.items() ^ new_leaves.items()}
    )
    return [
        (
            _to_utf8_safe(path),
            _to_utf8_safe(old_leaves.get(path)),
            _to_utf8_safe(new_leaves.get(path)),
        )
        for path in changed_paths
    ]


def _flatten_leaves(root: str, text: str) -> dict[str, str]:
    leaves = {}
    stack = [
        (root, value) for value in _try_parse_json(text, parse_int=str, parse_float=str)
    ]
    while stack:
        path, value = stack.pop()
        if isinstance(value, str):
            leaves[path] = value
        elif isinstance(value, dict):
            stack += [(f"{path}.{key}", member) for key, member in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[{index}]", item) for index, item in enumerate(value)]
        elif value is not None:
            leaves[path] = json.dumps(value)
    return leaves


def _try_parse_json(text: str, **kwargs) -> list:
    """Return the parsed value in a single-element list, or an empty list if the text is not valid JSON."""
    try:
        return [json.loads(text, parse_constant=_reject_constant, **kwargs)]
    except (ValueError, RecursionError):
        return []


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _to_utf8_safe(text: str | None) -> str | None:
    """Replace unpaired surrogates, which JSON allows but UTF-8 cannot encode."""
    return text and text.encode("utf-8", "replace").decode("utf-8")
