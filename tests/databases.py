"""An embedded database that runs in the test JVM, with no server or open port required."""

import os
import uuid
from dataclasses import replace


def _to_source_name(name: str) -> str:
    return "".join(
        word.upper() if word in ("id", "url") else word.title()
        for word in name.split("_")
    )
