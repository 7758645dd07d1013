"""Entry point for ``python -m navledger``."""

from navledger.cli import main

main()
