from hypothesis import settings

# The first call of an Arrow or NumPy kernel can be slow, and a run should leave no files behind.
settings.register_profile("operators", deadline=None, database=None, derandomize=True)
settings.load_profile("operators")
