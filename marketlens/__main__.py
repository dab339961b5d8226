"""``python -m marketlens``: the command entry (see ``marketlens.plans.cli``)."""

from marketlens.plans.cli import main

main()
