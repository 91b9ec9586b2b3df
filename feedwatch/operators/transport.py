"""Executor-side sending of reminder payloads.

This module is shipped to executors by value (it imports nothing from the
package), so workers need not have the package installed. Each task opens one
transport session and sends its payloads one by one; any failure becomes that
row's status and the task carries on.
"""

from __future__ import annotations

import json
import urllib.error
import urllib.request


class WebhookTransport:
    """POST each payload as JSON to an HTTP endpoint.

    Every request carries an ``Idempotency-Key`` header derived from the run
    and the payload, so a retried task does not make the receiver send twice.
    """

    def __init__(self, endpoint: str, timeout: float = 30.0):
        if not endpoint:
            raise ValueError("a live dispatch needs an explicit endpoint")
        self.endpoint = endpoint
        self.timeout = timeout

    def send(self, body: str, key: str, distributor_id: str | None) -> str | None:
        req = urllib.request.Request(
            self.endpoint, data=body.encode("utf-8"), method="POST",
            headers={"Content-Type": "application/json; charset=utf-8", "Idempotency-Key": key})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                if resp.status >= 400:
                    return f"HTTP {resp.status}"
        except urllib.error.HTTPError as exc:
            return f"HTTP {exc.code}"
        except Exception as exc:
            return str(exc) or exc.__class__.__name__
        return None


class RuleTransport:
    """A transport stand-in for rehearsals: no network, failures by rule.

    It fails with 'HTTP 503' when the distributor id, after its first
    character, is all ASCII digits whose value is divisible by ``divisor``.
    Its answer depends on the payload alone, so a repeated task changes nothing.
    """

    def __init__(self, divisor: int = 7):
        self.divisor = divisor

    def _fails(self, distributor_id: str | None) -> bool:
        digits = (distributor_id or "")[1:]
        return bool(digits) and digits.isascii() and digits.isdigit() and int(digits) % self.divisor == 0

    def send(self, body: str, key: str, distributor_id: str | None) -> str | None:
        json.loads(body)
        if self._fails(distributor_id):
            return "HTTP 503"
        return None


def send_partitions(transport):
    """Build the mapInPandas function that sends each row once.

    Input columns: key, body, distributor_id plus pass-through columns.
    Output adds status and error.
    """

    def run(batches):
        for pdf in batches:
            statuses, errors = [], []
            for key, body, dist in zip(pdf["key"], pdf["body"], pdf["distributor_id"]):
                try:
                    err = transport.send(body, key, dist)
                except Exception as exc:
                    # Any failure is that payload's outcome; the other payloads still go out.
                    err = str(exc) or exc.__class__.__name__
                statuses.append("sent" if err is None else f"error: {err}")
                errors.append(err)
            out = pdf.drop(columns=["key", "body"])
            out["status"] = statuses
            out["error"] = errors
            yield out

    return run
