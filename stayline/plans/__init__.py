"""Job entry points: plain functions built from restartable stages and called by a scheduler or the CLI."""
