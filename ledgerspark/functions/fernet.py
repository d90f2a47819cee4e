"""Fernet tokens with Spark's built-in functions.

A token is URL-safe base64 of: version byte 0x80, an 8-byte big-endian
timestamp, a 16-byte IV, AES-128-CBC ciphertext with PKCS7 padding, and an
HMAC-SHA256 over everything before it. Of the 32-byte key, bytes 0-15 sign
and bytes 16-31 encrypt.

HMAC is two nested ``sha2`` calls over the key padded with 0x36 and 0x5c;
Spark's CBC mode uses the same ``IV || ciphertext`` layout as Fernet, so no
user-defined function or hand-written cipher is needed. The key material
comes from a DataFrame (never a literal), so it does not appear in query
plans. The check is not constant-time: suitable for batch jobs, not for an
online service.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

VERSION_HEX = "80"
HEADER_BYTES = 1 + 8 + 16
MAC_BYTES = 32
MIN_TOKEN_BYTES = HEADER_BYTES + 16 + MAC_BYTES
BLOCK_SIZE = 64  # SHA-256 block size, the HMAC key pad length


def urlsafe_b64decode(text: Column) -> Column:
    """Decode URL-safe base64 text (``-`` and ``_`` for ``+`` and ``/``); null if it is damaged."""
    return F.try_to_binary(F.translate(text, "-_", "+/"), F.lit("base64"))


def urlsafe_b64encode(data: Column) -> Column:
    """URL-safe base64 with padding and no line breaks."""
    return F.translate(F.regexp_replace(F.base64(data), r"[\r\n]", ""), "+/", "-_")


def _xor_pad(key16: Column, byte: int) -> Column:
    """The 16-byte signing key XOR ``byte``, zero-padded to the 64-byte block (also XOR ``byte``)."""
    hexed = F.array_join(F.transform(
        F.sequence(F.lit(1), F.lit(16)),
        lambda i: F.lpad(F.hex(F.conv(F.hex(F.substring(key16, i, 1)), 16, 10).cast("bigint")
                               .bitwiseXOR(F.lit(byte))), 2, "0")), "")
    return F.unhex(F.concat(hexed, F.lit(("%02X" % byte) * (BLOCK_SIZE - 16))))


def key_material(fernet_key: Column) -> tuple[Column, Column, Column]:
    """``(inner pad key, outer pad key, encryption key)`` of a base64 Fernet key."""
    raw = urlsafe_b64decode(fernet_key)
    signing = F.substring(raw, 1, 16)
    return _xor_pad(signing, 0x36), _xor_pad(signing, 0x5C), F.substring(raw, 17, 16)


def hmac_sha256(ipad: Column, opad: Column, message: Column) -> Column:
    return F.unhex(F.sha2(F.concat(opad, F.unhex(F.sha2(F.concat(ipad, message), 256))), 256))


def token_parts(token_bytes: Column) -> dict[str, Column]:
    """Signed part, MAC, ``IV || ciphertext`` and a well-formedness flag of a decoded token."""
    n = F.length(token_bytes)
    return {
        "signed": F.substring(token_bytes, F.lit(1), n - MAC_BYTES),
        "mac": F.substring(token_bytes, n - (MAC_BYTES - 1), F.lit(MAC_BYTES)),
        "iv_ct": F.substring(token_bytes, F.lit(10), n - (9 + MAC_BYTES)),
        "well_formed": (token_bytes.isNotNull() & (n >= MIN_TOKEN_BYTES)
                        & (F.hex(F.substring(token_bytes, 1, 1)) == VERSION_HEX)
                        & (((n - HEADER_BYTES - MAC_BYTES) % 16) == 0)),
    }


def encrypt_token(plaintext: Column, ipad: Column, opad: Column, enc_key: Column,
                  timestamp: Column | None = None) -> Column:
    """Fernet token text (as binary) of ``plaintext``; the IV is random, so tokens differ per run."""
    ts = timestamp if timestamp is not None else F.unix_timestamp(F.current_timestamp())
    ts_bytes = F.unhex(F.lpad(F.hex(ts.cast("bigint")), 16, "0"))
    iv_ct = F.aes_encrypt(plaintext, enc_key, F.lit("CBC"), F.lit("PKCS"))
    signed = F.concat(F.unhex(F.lit(VERSION_HEX)), ts_bytes, iv_ct)
    token = F.concat(signed, hmac_sha256(ipad, opad, signed))
    return urlsafe_b64encode(token).cast("binary")


def output_name(path: Column) -> Column:
    """Name of a decrypted file: a final ``.enc`` removed, else ``_decrypted`` before the extension."""
    base_ext = r"^(.*/)?([^/]*?)(\.[^./]*)?$"
    no_enc = F.regexp_replace(path, r"\.enc$", "")
    with_suffix = F.concat(F.regexp_extract(path, base_ext, 1), F.regexp_extract(path, base_ext, 2),
                           F.lit("_decrypted"), F.regexp_extract(path, base_ext, 3))
    return F.when(path.endswith(".enc"), no_enc).otherwise(with_suffix)
