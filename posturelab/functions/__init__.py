"""Column expressions: message decoding, posture rules, time arithmetic, record builders."""
