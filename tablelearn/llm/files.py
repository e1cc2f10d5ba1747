"""Reading and writing plain files of shared storage from inside tasks."""

from __future__ import annotations

from pyarrow import fs


def open_output(path: str):
    """A binary output stream; ``path`` is an absolute path or a URI (file, hdfs, s3, gs)."""
    system, place = fs.FileSystem.from_uri(path)
    system.create_dir(place.rpartition("/")[0], recursive=True)
    return system.open_output_stream(place, compression=None)


def open_input(path: str, seekable: bool = False):
    system, place = fs.FileSystem.from_uri(path)
    return system.open_input_file(place) if seekable else system.open_input_stream(place, compression=None)
