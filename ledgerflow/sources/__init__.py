"""Topic readers and the decoders that turn raw messages into typed records."""
