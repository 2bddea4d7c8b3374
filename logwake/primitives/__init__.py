"""DataFrame primitives that keep work distributed under heavy key skew."""
