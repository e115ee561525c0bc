"""The `matchflow` CLI. Exits with 0 on success, 1 if the job fails and 2 if its settings are invalid."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence

from matchflow.cli.commands import COMMANDS
from matchflow.cli.options import Invocation, build_parser
from matchflow.session import build_session
from matchflow.settings import SettingsError

logger = logging.getLogger("matchflow")

SUCCEEDED, FAILED, BAD_SETTINGS = 0, 1, 2


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser(COMMANDS).parse_args(argv)
    logging.basicConfig(format="%(asctime)s [%(levelname)s] %(name)s: %(message)s")
    logger.setLevel(args.log_level)
    start_time = time.monotonic()
    try:
        args.run(Invocation(build_session(args.master), args))
    except SettingsError as error:
        logger.error("%s cannot start: %s", args.command, error)
        return BAD_SETTINGS
    except Exception:
        logger.exception("%s failed", args.command)
        return FAILED
    logger.info("%s took %.1f s", args.command, time.monotonic() - start_time)
    return SUCCEEDED
