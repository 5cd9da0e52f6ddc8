"""``python -m caseline``: run one job from the command line (see ``caseline.cli``)."""

from caseline.cli import main

main()
