"""Pipeline steps and orchestration for loading the star schema from the raw layer."""
