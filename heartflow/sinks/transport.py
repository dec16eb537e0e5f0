"""Transports that deliver one message and return the receiver's id.

A transport is built on an executor by a factory (a picklable callable), once
per partition, and its ``send(payload, key)`` returns a message id or raises.
"""

from __future__ import annotations

import hashlib
import json
import urllib.request


class HttpTransport:
    """POST a JSON body to ``url`` with a timeout; the response body (or the
    HTTP status) is the message id.  ``key`` travels in a header so the
    receiver can drop repeats."""

    def __init__(self, url: str, timeout: float = 5.0, key_header: str = "Idempotency-Key"):
        self.url = url
        self.timeout = timeout
        self.key_header = key_header

    def send(self, payload: str, key: str) -> str:
        req = urllib.request.Request(
            self.url,
            data=payload.encode("utf-8"),
            method="POST",
            headers={"Content-Type": "application/json", self.key_header: key},
        )
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            text = resp.read().decode("utf-8", "replace").strip()
            return text or str(resp.status)


class DryRunTransport:
    """Delivers nothing; returns a deterministic id per (channel, key) so a
    pipeline can be rehearsed end to end without an endpoint."""

    def __init__(self, channel: str = "dry-run"):
        self.channel = channel

    def send(self, payload: str, key: str) -> str:
        json.loads(payload)
        digest = hashlib.sha1(f"{self.channel}:{key}".encode()).hexdigest()[:16]
        return f"{self.channel}-{digest}"


class DryRunPushes(DryRunTransport):
    """Like :class:`DryRunTransport`, for push messages: a message without a
    token has no phone to go to and is refused."""

    def send(self, payload: str, key: str) -> str:
        if not json.loads(payload).get("token"):
            raise ValueError("empty token")
        return super().send(payload, key)


class FaultyEndpoint(DryRunTransport):
    """Like :class:`DryRunTransport`, for rehearsing failures: alerts without a
    device are refused, and with ``refuse_odd`` those of odd log offsets."""

    def __init__(self, channel: str, refuse_odd: bool):
        super().__init__(channel)
        self.refuse_odd = refuse_odd

    def send(self, payload: str, key: str) -> str:
        if not json.loads(payload).get("DEVICE_ID"):
            raise ValueError("empty device")
        if self.refuse_odd and int(key.rsplit("-", 1)[1]) % 2:
            raise ConnectionError("refused")
        return super().send(payload, key)


def http_factory(url: str, timeout: float = 5.0):
    """Factory for :class:`HttpTransport`, safe to ship to executors."""

    def make() -> HttpTransport:
        return HttpTransport(url, timeout)

    return make


def dry_run_factory(channel: str):
    def make() -> DryRunTransport:
        return DryRunTransport(channel)

    return make
