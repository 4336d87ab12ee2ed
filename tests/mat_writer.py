"""Write Level 5 MAT-files for tests."""

import struct
import zlib

import numpy as np

_STORAGE_CODES = {
    "i1": 1,
    "u1": 2,
    "i2": 3,
    "u2": 4,
    "i4": 5,
    "u4": 6,
    "f4": 7,
    "f8": 9,
    "i8": 12,
}

CHAR_CLASS = 4
DOUBLE_CLASS = 6
SINGLE_CLASS = 7
UINT8_CLASS = 9
LOGICAL, COMPLEX = 0x200, 0x800


def encode_element(type_code: int, payload: bytes, order: str) -> bytes:
    if 0 < len(payload) <= 4:
        return struct.pack(f"{order}I", len(payload) << 16 | type_code) + payload.ljust(
            4, b"\0"
        )
    return (
        struct.pack(f"{order}II", type_code, len(payload))
        + payload
        + b"\0" * (-len(payload) % 8)
    )


def encode_variable(
    name: str, values, order="<", storage="f8", flags=DOUBLE_CLASS, compress=False
) -> bytes:
    values = np.asarray(values)
    data_element = encode_element(
        _STORAGE_CODES[storage], values.astype(order + storage).tobytes("F"), order
    )
    subelements = [
        encode_element(6, struct.pack(f"{order}II", flags, 0), order),
        encode_element(5, struct.pack(f"{order}{values.ndim}i", *values.shape), order),
        encode_element(1, name.encode(), order),
        data_element * (2 if flags & COMPLEX else 1),
    ]
    matrix_element = encode_element(14, b"".join(subelements), order)
    if not compress:
        return matrix_element
    compressed = zlib.compress(matrix_element)
    return struct.pack(f"{order}II", 15, len(compressed)) + compressed


def encode_mat_file(*variables: bytes, order="<") -> bytes:
    version_and_endian = struct.pack(f"{order}HH", 0x0100, 0x4D49)
    return b"MATLAB 5.0 MAT-file".ljust(124) + version_and_endian + b"".join(variables)


def encode_recording(values, order="<", **options) -> bytes:
    return encode_mat_file(
        encode_variable("newData", values, order, **options), order=order
    )
