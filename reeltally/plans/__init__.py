"""Query plans and jobs composed from sources and operators."""
