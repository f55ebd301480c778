"""A folder of export files loads end to end: files read as text, routed, cleaned and stored."""

import io
import os
import time
import zipfile

from phonelake.plans.ingest import ingest
from phonelake.plans.store import Store
from phonelake.sources.files import landing_from_files


def _xlsx(rows):
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    body = ""
    for n, row in enumerate(rows, 1):
        cells = "".join(
            f'<c r="{chr(65 + i)}{n}" t="inlineStr"><is><t>{v}</t></is></c>' for i, v in enumerate(row) if v is not None
        )
        body += f'<row r="{n}">{cells}</row>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}"><sheets><sheet name="S" sheetId="1"/></sheets></workbook>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{body}</sheetData></worksheet>')
    return buf.getvalue()


def test_folder_of_files_loads(spark, scratch):
    # All file contents below are made up for the test.
    folder = f"{scratch}/landing"
    os.makedirs(f"{folder}/b1/dev", exist_ok=True)
    os.makedirs(f"{folder}/b1/_dev", exist_ok=True)
    files = {
        "b1/dev/contacts.xlsx": _xlsx([["Name", "Phone Number", "Email Id", "Last Contacted"], ["Ann", "+0555", None, "Jan 2, 1:00 PM"], [None, "1", None, None]]),
        "b1/dev/chats.CSV": 'Messenger,Time,Sender,Text\nA,"Jan 5, 3:07 PM",Ann,"hi\nthere"\nA,"Jan 5, 3:07 PM",Ann,"hi\nthere"\nB,"Jan 6, 9:00 AM",You,"say ""ok"""\n',
        "b1/dev/sms.csv": "SMS Type,Time,From To,Text,Location,Name\nsent,\"Jan 7, 1:00 PM\",+0555,yo,Home,Ann\nreceived,\"Jan 7, 1:05 PM\",777,hey, NA ,Zed\n",
        "b1/dev/header_only.csv": "Call Type,Time,From To,Duration (Sec),Location\n",
        "b1/dev/notes.txt": "Messenger,Time,Sender,Text\nA,t,s,x\n",
        "b1/dev/empty.csv": "",
        "b1/dev/odd.csv": "Foo,Bar\n1,2\n",
        "b1/_dev/.calls.csv": 'Call Type,Time,From To,Duration (Sec),Location\nmissed,"Jan 8, 1:00 PM",777,0,Home\n',
        "b1/dev/_wide.csv": ",".join([*(f"x{k}" for k in range(70)), "Application Name", "Package Name", "Installed Date"]) + "\n" + "," * 70 + "a,b,c\n",
    }
    for i, (name, content) in enumerate(files.items()):
        path = f"{folder}/{name}"
        with open(path, "wb") as f:
            f.write(content.encode() if isinstance(content, str) else content)
        os.utime(path, (time.time() - 100 + i, time.time() - 100 + i))
    landing = landing_from_files(spark, folder)
    store = Store(spark, f"{scratch}/store")
    report = {os.path.basename(r.path): r for r in ingest(landing, store).collect()}
    assert report["notes.txt"].status == "refused"
    assert report["odd.csv"].status == "unrouted"
    assert len(report) == len(files)
    assert report["empty.csv"].status == "unrouted"
    assert (report[".calls.csv"].status, report[".calls.csv"].rows_out) == ("loaded", 1)
    assert (report["_wide.csv"].status, report["_wide.csv"].rows_out) == ("loaded", 1)
    assert [r.package_name for r in store.table("installedapps").collect()] == ["b"]
    assert (report["header_only.csv"].status, report["header_only.csv"].rows_in) == ("loaded", 0)
    assert (report["chats.CSV"].rows_in, report["chats.CSV"].duplicates, report["chats.CSV"].rows_out) == (3, 1, 2)
    assert (report["contacts.xlsx"].rejected, report["contacts.xlsx"].rows_out) == (1, 1)
    contacts = {r.name: (r.contact_id, r.phone_number) for r in store.table("contacts").collect()}
    assert contacts["Ann"] == (1, "+0555")
    chats = sorted((r.message_id, r.text, r.contact_id) for r in store.table("chat_messages").collect())
    assert chats == [(1, "hi\nthere", 1), (2, 'say "ok"', contacts["You"][0])]
    sms = sorted((r.sms_id, r.contact_id, r.location_id) for r in store.table("sms_messages").collect())
    locations = {r.location_text: r.location_id for r in store.table("locations").collect()}
    assert sms == [(1, 1, locations["Home"]), (2, contacts["Zed"][0], locations["NA"])]
