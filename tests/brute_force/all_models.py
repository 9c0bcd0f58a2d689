"""Registry of reference models, keyed by query name."""

from tests.brute_force import configuration, cycles, deliveries, ledger, staged

MODELS = {
    name: function
    for module in (configuration, cycles, deliveries, ledger, staged)
    for name, function in vars(module).items()
    if getattr(function, "is_model", False)
}
