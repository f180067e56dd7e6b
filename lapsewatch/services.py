"""External services used by a mailing: the paid email validator and the mail transport.

Both are plain callables supplied by the caller. A validator takes an email address, a transport
takes a :class:`Message`, and each returns whether the input was accepted. They are called
concurrently from multiple threads on the executors. An :class:`OSError` (timeout, refused
connection, SMTP error) is recorded as "no response" for that call only. Any other exception is
recorded the same way, then fails the job once the responses received so far are persisted.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any, NamedTuple

DEFAULT_CONCURRENCY = 150


class ServiceError(RuntimeError):
    """An external service raised an exception other than :class:`OSError`."""


class Message(NamedTuple):
    """The payload passed to a mail transport.

    The content fields are None when only the message key is known. ``attempt`` is 1 for the
    initial delivery; for retries it is the retry number, also starting at 1.
    """

    as_of: int
    id: int
    sender: str | None
    recipient: str | None
    body: str | None
    attempt: int

    @property
    def idempotency_key(self) -> tuple[int, int]:
        """A key that is stable across attempts, so the provider can deduplicate requests."""
        return self.as_of, self.id


@dataclass(frozen=True)
class Service:
    """An external service with its concurrency and commit limits.

    ``concurrency`` caps in-flight calls across the whole cluster. Responses are committed after
    roughly ``seconds_per_commit`` or ``calls_per_commit``, whichever comes first, which bounds the
    number of calls repeated after an executor is lost.
    """

    call: Callable[[Any], bool]
    concurrency: int = DEFAULT_CONCURRENCY
    calls_per_commit: int = 250_000
    seconds_per_commit: float = 300.0

    def __post_init__(self) -> None:
        if self.concurrency < 1 or self.calls_per_commit < 1:
            raise ValueError("concurrency and calls_per_commit must be at least 1")


def digest_accepts(text: str) -> bool:
    """Deterministically accept about half of inputs: those whose MD5 hex digest starts with 0-7."""
    return hashlib.md5(text.encode(), usedforsecurity=False).digest()[0] < 0x80


def time_out_on_a_quarter(text: str) -> bool:
    """Like :func:`digest_accepts`, but simulate a timeout if the hex digest ends with 0-3."""
    if hashlib.md5(text.encode(), usedforsecurity=False).digest()[-1] % 16 < 4:
        raise TimeoutError("the stand-in validator gave no answer")
    return digest_accepts(text)


def accept_every_message(message: Message) -> bool:
    """Accept a message without sending it."""
    return True


def accept_half_of_attempts(message: Message) -> bool:
    """Deterministically accept about half of all attempts without sending anything."""
    return digest_accepts(f"{message.as_of}:{message.id}:{message.attempt}")


# Stub services for dry runs. They incur no cost and make no external calls.
DRY_RUN_VALIDATOR = Service(digest_accepts)
FLAKY_DRY_RUN_VALIDATOR = Service(time_out_on_a_quarter)
DRY_RUN_TRANSPORT = Service(accept_every_message)
FLAKY_DRY_RUN_TRANSPORT = Service(accept_half_of_attempts)
