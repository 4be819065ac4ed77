"""DataFrame-to-DataFrame operators: manifests, ledgers, modules, validation, consolidation, reports."""
