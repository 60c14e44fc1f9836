"""Table names, ledger columns and report labels shared by all jobs."""

# Tables present at every site. Their IDs are only meaningful in combination with site_id.
SITE_TABLES = (
    "points",
    "rules",
    "rule_points",
    "interfaces",
    "services",
    "equipment",
    "data_sources",
)
LOOKUP_DICTIONARIES = ("business_attributes", "workshop_codes")

# Maximum lengths of string columns in a database copy, and the one staged column with no limit.
STAGING_WIDTH = 200
LEDGER_WIDTH = 255
UNLIMITED_COLUMNS = ("tag_desc",)

# The calculation ledger's columns in order, as (name, source, display header).
CALC_LEDGER_LAYOUT = (
    ("base_name", "equipment", "基地"),
    ("aggregation_name", "rules", "聚合名称"),
    ("rule_attribute", "rules.business_attribute", "聚合分类"),
    ("aggregation_dimension", "rules", "聚合维度"),
    ("business_code", "rules", "聚合名称_编码"),
    ("description", "rules", "描述"),
    ("business_info1", "rule_points", "辅助列1"),
    ("business_info2", "rule_points", "辅助列2"),
    ("business_info3", "rule_points", "辅助列3"),
    ("workshop_section", "equipment", "工段"),
    ("equipment_name", "equipment", "设备名称"),
    ("equipment_sub_type", "equipment", "设备子类型"),
    ("rule_attribute_id", "business_attributes.id", "聚合分类(能介)ID"),
    ("tag_name", "points", "采集点名称"),
    ("device_name", "data_sources", "数据源名称"),
    ("tag_code", "points", "采集点编码"),
    ("tag_id", "rule_points", "采集点ID"),
    ("equipment_id", "points", "设备ID"),
    ("workshop", "equipment", "车间"),
    ("workshop_code", "workshop_codes", "车间代码"),
    ("equipment_code", "equipment", "设备编码"),
    ("verify_status", "points", "校验状态"),
    ("general_attribute", "points", "一般属性"),
    ("point_attribute", "points.business_attribute", "业务属性"),
    ("classification", "points", "采集点分类"),
    ("equipment_type", "equipment", "设备类型"),
    ("equipment_attribute", "equipment", "设备属性（生产/厂务）"),
    ("service_name", "services", "服务名称"),
    ("service_code", "services", "服务编码"),
    ("is_enable", "services", "服务是否启用"),
    ("statistics_type", "services", "统计类型"),
    ("statistics_mode", "services", "计算方式"),
    ("interface_name", "interfaces", "接口名称"),
    ("interface_code", "interfaces", "接口编码"),
    ("interface_type", "interfaces", "接口类型"),
    ("interface_url", "interfaces", "接口URL"),
    ("service_type", "interfaces", "接口服务对象"),
    ("interface_topic", "interfaces", "接口topic"),
    ("aggregation_code", "rules", "聚合编码"),
    ("application_agency", "rules", "应用方"),
    ("datasource_num", "rules", "数据源数量"),
    ("equipment_num", "rules", "设备数量"),
    ("tag_num", "rules", "采集点数量"),
    ("production_processes", "equipment", "工序"),
    ("creator", "rules", "创建人"),
    ("updater", "rules", "更新人"),
    ("create_time", "rules", "创建时间"),
    ("update_time", "rules", "更新时间"),
)
LEDGER_COLUMNS = tuple(name for name, _, _ in CALC_LEDGER_LAYOUT)

# A snapshot's summary contains the rows of all sites, each tagged with its site's short name.
SUMMARY_COLUMNS = (*LEDGER_COLUMNS, "source_site")

# Columns that both point ledger variants select from the points and equipment tables.
POINT_COLUMNS = (
    "tag_name",
    "tag_code",
    "tag_desc",
    "ori_tag_name",
    "equipment_id",
    "general_attribute",
    "business_attribute",
    "classification",
    "verify_status",
)
EQUIPMENT_COLUMNS = (
    "equipment_name",
    "equipment_code",
    "base_name",
    "workshop",
    "workshop_section",
    "production_processes",
    "equipment_type",
    "equipment_sub_type",
    "equipment_attribute",
)

# The composite key on which the audit matches ledger rows, and the placeholder for a missing key value.
AUDIT_KEY = ("base_name", "aggregation_name", "tag_id")
UNKNOWN = "未知"

# The three change types. Each has a changelog section and a notice shown when that section is empty.
MODIFIED = "修改"
ADDED = "新增"
REMOVED = "删除"
SECTION_NAMES = {MODIFIED: "修改明细", ADDED: "新增记录", REMOVED: "删除记录"}
EMPTY_NOTICES = {
    MODIFIED: "本次无修改记录",
    ADDED: "本次无新增记录",
    REMOVED: "本次无删除记录",
}

# Changelog notices for an unreadable site: either its previous data was reused, or it has no data.
STALE_SITE_NOTICE = "读取失败，沿用此前的数据"
MISSING_SITE_NOTICE = "读取失败，没有数据"

# Display headers that replace column names in reports.
DISPLAY_HEADERS = {
    **{name: header for name, _, header in CALC_LEDGER_LAYOUT},
    "source_site": "数据来源",
    "change_type": "变更类型",
    "field": "变更字段",
    "old_value": "旧值",
    "new_value": "新值",
    "notice": "提示",
}
COLUMN_NAMES = {header: name for name, header in DISPLAY_HEADERS.items()}

# Display headers for the point ledger, which has some additional columns.
POINT_HEADERS = {
    **DISPLAY_HEADERS,
    "site_name": "数据来源",
    "point_id": "采集点ID",
    "tag_desc": "采集点描述",
    "ori_tag_name": "原始点位名称",
    "business_attribute": "业务属性",
    "device_id": "数据源ID",
    "source_device_name": "数据源名称",
}
