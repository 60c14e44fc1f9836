"""Schema-agnostic DataFrame transformations with no site- or meter-specific logic."""
