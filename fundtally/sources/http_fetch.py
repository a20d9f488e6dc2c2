"""HTTP client for the campaign service."""

from dataclasses import dataclass, field
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

# The request header that carries the API token.
TOKEN_HEADER = "api_token"


@dataclass(frozen=True)
class HttpFetch:
    """A ``fetch`` callable for :class:`fundtally.sources.service.LiveService` that sends one GET per call."""

    base_url: str
    token: str = field(repr=False)
    timeout_seconds: float = 300.0

    def __call__(self, path: str) -> tuple[int, str | None]:
        request = Request(self.base_url.rstrip("/") + path)
        # Use an unredirected header so that a redirect cannot leak the token to another host.
        request.add_unredirected_header(TOKEN_HEADER, self.token)
        try:
            with urlopen(request, timeout=self.timeout_seconds) as response:
                return response.status, response.read().decode(
                    "utf-8-sig", errors="replace"
                )
        except HTTPError as error:
            return error.code, None
        except HTTPException as error:
            raise ConnectionError(f"The response to {path} broke off.") from error
