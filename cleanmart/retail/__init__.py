"""The retail pipeline: five sources, their validation rules and the target star schema."""
