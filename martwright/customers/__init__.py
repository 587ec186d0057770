"""Customer master data: identity resolution across names and ids."""
