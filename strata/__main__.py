"""``python -m strata``: see :mod:`strata.cli`."""

from strata.cli import main

main()
