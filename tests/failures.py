"""Fault injection for testing job restarts."""


class Interrupted(Exception):
    """Raised to simulate a crash."""


def count_calls(monkeypatch, target, name, fail_at=None):
    """Record calls to a function in the returned list, and raise ``Interrupted`` after call number ``fail_at``."""
    original, calls = getattr(target, name), []

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        calls.append(args)
        if len(calls) == fail_at:
            raise Interrupted
        return result

    monkeypatch.setattr(target, name, wrapper)
    return calls
